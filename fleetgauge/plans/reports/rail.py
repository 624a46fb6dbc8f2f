"""The rail report, with figures for every operator."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.danish import MONTH_ABBREVIATIONS
from fleetgauge.operators.numbering import with_row_number
from fleetgauge.plans.rail import figures as rail
from fleetgauge.plans.rail.history import build_rates_from_history
from fleetgauge.plans.rail.rates import (
    LONG_DISTANCE,
    monthly_punctuality,
    read_rates,
    get_reliability_values,
)
from fleetgauge.plans.reports.layout import union_figures
from fleetgauge.sources.delimited import SEMICOLON, line_order
from fleetgauge.sources.editions import Edition, OutputFolder
from fleetgauge.sources.tables import Inputs

FIGURE_SCHEMA = "operator_id bigint, tog_type string, type_navn string, aar int, month_no int, pct double"
DOWNLOAD_SHEET = "Figur 1"


def _build_download_lines(last_12_months: DataFrame) -> DataFrame:
    """Filter to the long-distance series, sort the rows and select the download columns."""
    month = F.element_at(F.lit(list(MONTH_ABBREVIATIONS)), F.col("month_no"))
    long_distance = last_12_months.filter(F.col("tog_type").contains(LONG_DISTANCE))
    return long_distance.orderBy(
        "operator_id", "tog_type", "type_navn", "aar", "month_no"
    ).select(
        "operator_id",
        F.col("type_navn").alias("type"),
        "aar",
        month.alias("maaned"),
        "pct",
        "tog_type",
        F.concat_ws(" ", month, "aar").alias("aar_md"),
    )


def _write_figures(edition: Edition, rates: DataFrame) -> DataFrame:
    """Write all report tables and return the union of the three punctuality figures."""
    monthly = edition.write_all(
        {
            "monthly_punctuality": monthly_punctuality(rates),
            "rail_reliability_recent": rail.compare_recent_to_last_year(
                get_reliability_values(rates)
            ),
        }
    )["monthly_punctuality"]
    anchors = edition.write("anchor_months", rail.anchor_months(monthly))
    figures = {
        "last_12": rail.get_last_twelve_months(monthly, anchors),
        "year_overlay": rail.year_overlay(monthly, anchors),
        "same_month": rail.get_same_month_history(monthly, anchors),
    }
    breaches = rail.compute_breaches_by_span(monthly, anchors)
    stored = edition.write_all({**figures, "rail_target_breaches": breaches})
    edition.write_text(
        DOWNLOAD_SHEET, _build_download_lines(stored["last_12"]), SEMICOLON
    )
    return union_figures({name: stored[name] for name in figures}, FIGURE_SCHEMA)


def rail_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Publish the rail report: punctuality against target and over the years, and reliability."""
    with OutputFolder.for_job(
        spark, "rail_report", output_dir
    ).new_edition() as edition:
        return _write_figures(edition, read_rates(spark, input_dir, line_breaks))


def rail_download_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Publish the rail report and return the rows read back from its download file.

    The semicolon-delimited ``Figur 1`` holds each operator's last twelve months of long-distance
    targets and punctuality. ``line_no`` is the 1-based line number within each operator.
    """
    output = OutputFolder.for_job(spark, "rail_download_table", output_dir)
    with output.new_edition() as edition:
        _write_figures(edition, read_rates(spark, input_dir, line_breaks))
    lines = edition.read(DOWNLOAD_SHEET).withColumn("place", line_order())
    numbered = with_row_number(lines, ["operator_id"], ["place"], "line_no")
    data_cols = lines.drop("operator_id", "place").columns
    download = numbered.select("operator_id", F.col("line_no").cast("int"), *data_cols)
    return download.withColumnRenamed("type", "type_navn")


def workbook_rail_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the rail report for operators that deliver workbooks instead of long-format tables."""
    rates = build_rates_from_history(Inputs(spark, input_dir))
    with OutputFolder.for_job(
        spark, "workbook_rail_report", output_dir
    ).new_edition() as edition:
        return _write_figures(edition, edition.write("rail_rates", rates))
