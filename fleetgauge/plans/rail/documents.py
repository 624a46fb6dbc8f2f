"""Extract metrics from the text of the rail operators' monthly reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.categories import recode, rename_labels
from fleetgauge.functions.numbers import parse_decimal, parse_local_number
from fleetgauge.functions.periods import extract_named_month, month_abbreviation
from fleetgauge.functions.text import replace_literals, split_fields
from fleetgauge.operators.pagetext import (
    extract_keyword_rows,
    extract_page_table,
    field_at,
)
from fleetgauge.operators.pick import dedupe_first
from fleetgauge.plans.rail.rates import LONG_DISTANCE, SUBURBAN
from fleetgauge.sources.tables import read_table

DOCUMENT_KEY = ("sender_id", "doc_name")

# Front page layout: the line keyword, the abbreviation for long-distance trains, the prefix of a
# footer that scanning can append to a line, and the field position of each metric.
PUNCTUALITY_PAGE = 1
PUNCTUALITY_KEYWORD = "KUNDEPUNKTLIGHED"
LONG_DISTANCE_ABBREVIATION = "F&R"
FOOTER_PREFIX = " CVR"
PUNCTUALITY_FIELDS = {"pct": 3, "ytd_pct": 4, "target_pct": 5}

# Rolling-stock table layout: the page number, the first and last line, the field position of each
# metric, and a mapping from the table's abbreviations to the names used in the workbooks.
RELIABILITY_PAGE = 8
RELIABILITY_LINE_RANGE = (5, 12)
RELIABILITY_FIELDS = {"km_12m": 2, "km": 3, "km_goal": 4, "million_km": 5}
ROLLING_STOCK_NAMES = {"DD-": "Dobbeltdækkere", "IC1-": "IC1-vogne", "S-tog": "SA/SE"}


def _with_document_month(lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Add the document month to parsed lines, and flag those from each sender's latest document."""
    month = extract_named_month("doc_name")
    documents = pages.select(*DOCUMENT_KEY).distinct().withColumn("month", month)
    latest_docs = dedupe_first(
        documents, ["sender_id"], [F.desc_nulls_last("month"), "doc_name"]
    )
    return (
        lines.filter(month.isNotNull())
        .join(latest_docs, list(DOCUMENT_KEY), "left")
        .select(
            *DOCUMENT_KEY,
            "line_no",
            F.year(month).alias("aar"),
            month_abbreviation(month).alias("maaned"),
            F.isnotnull("month").alias("newest"),
            *lines.drop(*DOCUMENT_KEY, "line_no").columns,
        )
    )


def _filter_page(pages: DataFrame, page_no: int) -> DataFrame:
    return pages.filter(F.col("page_no") == page_no)


def extract_punctuality_lines(pages: DataFrame) -> DataFrame:
    """Return one row per punctuality line on the front page of each dated document."""
    lines = extract_keyword_rows(
        _filter_page(pages, PUNCTUALITY_PAGE), "page_text", PUNCTUALITY_KEYWORD
    )
    cleaned_line = F.substring_index(
        replace_literals("line", {" %": "", ",": "."}), FOOTER_PREFIX, 1
    )
    parsed = lines.withColumn("fields", split_fields(cleaned_line)).select(
        *DOCUMENT_KEY,
        "line_no",
        recode(
            field_at(1), {LONG_DISTANCE_ABBREVIATION: LONG_DISTANCE}, default=SUBURBAN
        ).alias("tog_type"),
        *(
            parse_decimal(field_at(pos)).alias(name)
            for name, pos in PUNCTUALITY_FIELDS.items()
        ),
    )
    # Deduplicate repeated pages after parsing to avoid shuffling the page text.
    return _with_document_month(parsed.distinct(), pages)


def extract_reliability_lines(pages: DataFrame) -> DataFrame:
    """Return one row per line of the rolling-stock table in each dated document."""
    table = extract_page_table(
        _filter_page(pages, RELIABILITY_PAGE), "page_text", *RELIABILITY_LINE_RANGE
    )
    parsed = table.select(
        *DOCUMENT_KEY,
        "line_no",
        rename_labels(field_at(1), ROLLING_STOCK_NAMES).alias("type_navn"),
        *(
            parse_local_number(field_at(pos)).alias(name)
            for name, pos in RELIABILITY_FIELDS.items()
        ),
    )
    return _with_document_month(parsed.distinct(), pages)


def punctuality_text_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract monthly, year-to-date and target punctuality from each rail report's front page."""
    return extract_punctuality_lines(read_table(spark, input_dir, "report_pages"))


def reliability_page_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract kilometres between failures from each rail report's rolling-stock table."""
    return extract_reliability_lines(read_table(spark, input_dir, "report_pages"))
