"""Extract table rows from the text of report pages, without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.text import replace_literals, split_fields


def extract_keyword_rows(pages: DataFrame, text_col: str, keyword: str) -> DataFrame:
    """Return one row per ``line`` containing ``keyword``; ``line_no`` counts all lines from 1."""
    lines = pages.select(
        "*", F.posexplode(F.split(text_col, "\n")).alias("line_no", "line")
    )
    matching = lines.filter(F.col("line").contains(keyword))
    return matching.withColumn("line_no", F.col("line_no") + 1).drop(text_col)


def extract_page_table(
    pages: DataFrame, text_col: str, first_line: int, last_line: int
) -> DataFrame:
    """Parse a table at a fixed line range on each page into one row of ``fields`` per line.

    Lines broken after a hyphen are rejoined, and ``line_no`` skips blank lines. A line with a
    single field is the continuation of a wrapped label and is dropped.
    """
    lines = F.split(replace_literals(text_col, {"-\n": "-"}), "\n")
    non_blank_lines = F.filter(lines, lambda line: line.rlike(r"[^ \t]"))
    table_lines = F.slice(non_blank_lines, first_line, last_line - first_line + 1)
    return (
        pages.select("*", F.posexplode(table_lines).alias("line_no", "line"))
        .withColumns(
            {"line_no": F.col("line_no") + first_line, "fields": split_fields("line")}
        )
        .filter(F.size("fields") >= 2)
        .drop(text_col, "line")
    )


def field_at(place: int) -> Column:
    """Return the element of ``fields`` at a 1-based position, or null if out of range."""
    return F.get("fields", place - 1)
