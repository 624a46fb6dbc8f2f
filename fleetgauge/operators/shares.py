"""Category shares and yearly reporting buckets for flow metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import percent
from fleetgauge.functions.periods import mark_ytd, month_label
from fleetgauge.operators.aggregates import aggregate_to_rows, sum_where

YEAR_BUCKET = "year"
LATEST_BUCKET = "latest"


def share_of_total(
    value_col: str, keys: Sequence[str], digits: int | None = None
) -> Column:
    """Return each row's percentage of its group total. Expects one aggregated row per category."""
    return percent(value_col, F.sum(value_col).over(Window.partitionBy(*keys)), digits)


def annual_with_latest(
    flow: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    latest_period: Column,
) -> DataFrame:
    """Sum a flow metric per year of ``period``, and separately for the latest period.

    The result has ``kind`` (``year`` or ``latest``) and ``period`` (1 January, or the latest
    period). A single aggregation produces both kinds, so the input is scanned once.
    """
    flagged = flow.withColumns(
        {
            "_year": F.trunc("period", "year"),
            "_is_latest": F.col("period") == latest_period,
        }
    )
    is_latest = F.col("_is_latest")
    annual_aggs = {
        "kind": F.lit(YEAR_BUCKET),
        "period": F.col("_year"),
        **{column: F.sum(column) for column in value_cols},
    }
    latest_aggs = {
        "kind": F.lit(LATEST_BUCKET),
        "period": F.max(F.when(is_latest, F.col("period"))),
        **{column: sum_where(column, is_latest) for column in value_cols},
    }
    buckets = aggregate_to_rows(flagged, [*keys, "_year"], [annual_aggs, latest_aggs])
    return buckets.filter(F.col("period").isNotNull()).drop("_year")


def bucket_label(latest_month: Column) -> Column:
    """Label a bucket ``2024``, ``2025*`` (partial year as of ``latest_month``) or ``maj 2025``."""
    year_label = mark_ytd("period", latest_month)
    return F.when(F.col("kind") == YEAR_BUCKET, year_label).otherwise(
        month_label("period")
    )


def explode_segments(df: DataFrame, segments: Sequence[Column]) -> DataFrame:
    """Emit a row once per ``segment`` it belongs to; each expression yields a name or null."""
    return df.withColumn("segment", F.explode(F.array(*segments))).filter(
        F.isnotnull("segment")
    )
