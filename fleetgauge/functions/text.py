"""Clean headers and labels, and split text into fields."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName, as_column
from fleetgauge.functions.danish import LETTER_TRANSLITERATIONS

# Characters treated as word separators in a header cell.
HEADER_SEPARATORS = " ,.-/()"


def replace_literals(text: ColumnOrName, replacements: Mapping[str, str]) -> Column:
    """Apply literal replacements in order, each in a single pass."""
    text = as_column(text)
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def separators_to_underscores(text: ColumnOrName, separators: str) -> Column:
    """Replace each character in ``separators`` with ``_``, then ``__`` with ``_`` in one pass."""
    return replace_literals(
        F.translate(text, separators, "_" * len(separators)), {"__": "_"}
    )


def normalize_name(header: ColumnOrName) -> Column:
    """Normalize a header cell into a column name.

    For example, ``Køleanlæg`` becomes ``KOELEANLAEG`` and ``Nr.`` becomes ``NR_``.
    """
    return replace_literals(
        separators_to_underscores(F.upper(header), HEADER_SEPARATORS),
        LETTER_TRANSLITERATIONS,
    )


def sentence_case(name: ColumnOrName) -> Column:
    """Replace underscores with spaces, uppercase the first character and lowercase the rest."""
    words = replace_literals(name, {"_": " "})
    return F.concat(
        F.upper(F.left(words, F.lit(1))), F.lower(F.substr(words, F.lit(2)))
    )


def humanize_label(name: ColumnOrName) -> Column:
    """Convert a column name to a display label: ``LUKKET_KASSE`` becomes ``Lukket kasse``."""
    ascii_to_danish = {
        spelling: letter for letter, spelling in LETTER_TRANSLITERATIONS.items()
    }
    return sentence_case(F.trim(replace_literals(name, {"_": " ", **ascii_to_danish})))


def collapse_spaces(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and collapse consecutive spaces into one."""
    return F.trim(F.regexp_replace(text, " {2,}", " "))


def clean_label(label: ColumnOrName, remove: str) -> Column:
    """Delete every match of the regex ``remove``, then trim and collapse spaces."""
    return collapse_spaces(F.regexp_replace(label, remove, ""))


def text_part(text: ColumnOrName, separator: str, place: int) -> Column:
    """Split on the regex ``separator`` and return field ``place`` (1-based; -1 is the last)."""
    return F.try_element_at(F.split(text, separator), F.lit(place))


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into fields delimited by one or more spaces or tabs."""
    return F.regexp_extract_all(line, F.lit(r"[^ \t]+"), 0)
