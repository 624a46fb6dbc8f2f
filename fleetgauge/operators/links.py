"""Extract links from HTML pages.

A single regex scans each page tag by tag, following the HTML standard's tokenizer, so link-like
text in comments, scripts or other attributes is ignored. Possessive quantifiers keep matching time
linear and stack depth independent of page size. Pages stay in the JVM; only the link targets are
sent to Python for entity decoding.
"""

import html
import re
from html.entities import html5

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements whose content is parsed as text rather than markup.
_TEXT_ELEMENTS = "title|textarea|style|xmp|iframe|noembed|noframes"

_WHITESPACE = r"\t\n\f\r "
_NAME_END = rf"(?=[{_WHITESPACE}/>])"
_ATTRIBUTE_SEPARATOR = rf"[{_WHITESPACE}/]*+"
_EQUALS = rf"[{_WHITESPACE}]*+=[{_WHITESPACE}]*+"
_VALUE = rf"""(?>"[^"]*+"?|'[^']*+'?|[^{_WHITESPACE}>]*+)"""
_ATTRIBUTE = rf"(?:{_ATTRIBUTE_SEPARATOR}[^{_WHITESPACE}/>][^{_WHITESPACE}/>=]*+(?:{_EQUALS}{_VALUE})?+)"
_ATTRIBUTES = rf"{_ATTRIBUTE}*+{_ATTRIBUTE_SEPARATOR}"

# Inside "<!--", a nested "<script>" can open and close without ending the outer script.
_SCRIPT_END = rf"</script{_NAME_END}"
_SCRIPT_COMMENT_CHAR = rf"(?:(?!-->|{_SCRIPT_END}).)"
_INNER_SCRIPT = rf"<script{_NAME_END}{_SCRIPT_COMMENT_CHAR}*+(?:{_SCRIPT_END})?+"
_SCRIPT_TEXT = rf"(?:[^<]++|<!(?=--)(?:{_INNER_SCRIPT}|{_SCRIPT_COMMENT_CHAR})*+|(?!{_SCRIPT_END})<)*+"

_MARKUP = "(?is)" + "|".join(
    (
        rf"<a{_NAME_END}(?:(?!{_ATTRIBUTE_SEPARATOR}href[{_WHITESPACE}/>=]){_ATTRIBUTE})*+"
        rf"{_ATTRIBUTE_SEPARATOR}href{_EQUALS}({_VALUE}){_ATTRIBUTES}>",
        r"<!--(?:-?>|.*?(?:--!?>|\z))",
        rf"<script{_NAME_END}{_ATTRIBUTES}{_SCRIPT_TEXT}",
        rf"<({_TEXT_ELEMENTS}){_NAME_END}{_ATTRIBUTES}.*?(?=</\2{_NAME_END}|\z)",
        rf"<plaintext{_NAME_END}.*+",
        rf"</?[a-z][^{_WHITESPACE}/>]*+{_ATTRIBUTES}",
        r"<[!?/][^>]*+",
    )
)

_ENTITY = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*[;=]?)")


def _decode_entities(value: Column) -> Column:
    """Decode HTML entities in an attribute, where ``&copy=1`` and ``&copyright`` are plain text."""

    def replace_entity(entity: re.Match) -> str:
        if not entity[1].startswith("#"):
            return html5.get(entity[1], entity[0])
        try:
            return html.unescape(entity[0])
        except ValueError:
            return "\N{REPLACEMENT CHARACTER}"

    @F.pandas_udf("string")
    def decode(values: pd.Series) -> pd.Series:
        return values.str.replace(_ENTITY, replace_entity, regex=True)

    return decode(value)


def extract_links(pages: DataFrame, suffix: str) -> DataFrame:
    """Extract the links ending in ``suffix`` from pages with ``url`` and ``html`` columns.

    Returns ``url`` and ``link``. A target that doesn't start with ``http`` is appended to its
    page's origin. The result may contain duplicate links for a page.
    """
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(_MARKUP), 1))
    unquoted = F.regexp_replace("target", r"""(?s)^(["'])(.*)\1\z""", "$2")
    href = F.col("href")
    raw_links = (
        pages.select("url", F.explode(targets).alias("target"))
        .select("url", F.regexp_replace(unquoted, r"\r\n?", "\n").alias("href"))
        .where(href.endswith(suffix) | href.contains("&"))
    )
    # The explode blocks predicate pushdown, which would otherwise evaluate the UDF twice.
    decoded = raw_links.select(
        "url", F.explode(F.array(_decode_entities(href))).alias("href")
    )
    origin = F.when(href.startswith("http"), "").otherwise(
        F.substring_index("url", "/", 3)
    )
    return decoded.where(href.endswith(suffix)).select(
        "url", F.concat(origin, href).alias("link")
    )
