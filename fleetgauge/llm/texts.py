"""Text normalization, word tokenization and document keys shared by the operators."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of lowercase letters, digits and non-ASCII characters. Java matches this several times
# faster than the equivalent negated character class.
WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"
# Language code for text whose language is missing or unknown.
UNDETERMINED_LANGUAGE = "und"


def sanitize_text(column: str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def extract_words(text: Column) -> Column:
    """Extract :data:`WORD_PATTERN` matches after lowercasing A-Z; other letters keep their case."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # Fast path: on pure ASCII, lower() gives the same result without a per-character lookup.
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)


def count_words(text: Column) -> Column:
    """Count the words that :func:`extract_words` would return, without lowercasing the text."""
    return F.regexp_count(text, F.lit(WORD_PATTERN.replace("a-z", "a-zA-Z"))).cast(
        "long"
    )


def document_key(id_col: str, text_col: str) -> Column:
    """Return a SHA-256 digest of the id and text.

    Duplicate rows share a key. Different texts get different keys even if ids are equal or null.
    """
    doc_id = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    return F.unhex(F.sha2(F.concat(doc_id, F.lit("\0"), sanitize_text(text_col)), 256))


def build_translation_table(allowed_chars: str) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps disallowed ASCII to spaces."""
    lowered = bytes(range(256)).lower()
    return bytes(
        byte if byte > 127 or chr(byte) in allowed_chars else ord(" ")
        for byte in lowered
    )
