"""Per-operator metrics for punctuality against targets and kilometres between failures.

An operator's long-distance punctuality is its anchor series: the months in which it has a value
define "the last twelve months" and "this year" for all of the operator's series. Each figure builds
its list of months and joins on operator and month, so a large operator is spread over many tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.aggregates import aggregate_to_rows, max_where
from fleetgauge.operators.pick import trailing_periods
from fleetgauge.operators.series import MonthlySeries
from fleetgauge.operators.targets import summarize_target_breaches
from fleetgauge.plans.rail.rates import (
    ACTUAL,
    LONG_DISTANCE,
    TARGET,
    monthly_punctuality,
    read_rates,
    get_reliability_values,
)

OPERATOR_MONTH_KEY = ["operator_id", "month_index"]

SPAN_MONTHS = 12
OVERLAY_YEARS = 4
SAME_MONTH_YEARS = 11


def anchor_months(monthly_df: DataFrame) -> DataFrame:
    """Return each operator's last two spans of anchor months, ranked by ``recency`` (1 = latest)."""
    anchors_df = monthly_df.filter(
        (F.col("tog_type") == LONG_DISTANCE) & F.isnotnull("pct")
    )
    months_df = anchors_df.select(*OPERATOR_MONTH_KEY)
    return trailing_periods(months_df, ["operator_id"], "month_index", 2 * SPAN_MONTHS)


def _derive_months_from_latest(
    anchors_df: DataFrame, month_indexes: Column
) -> DataFrame:
    """Explode the ``month_indexes`` array, evaluated on each operator's latest ``month_index``."""
    latest_df = anchors_df.filter(F.col("recency") == 1)
    return latest_df.select(
        "operator_id", F.explode(month_indexes).alias("month_index")
    )


def _build_figure(
    monthly_df: DataFrame, selected_months_df: DataFrame, *metrics: str
) -> DataFrame:
    renamed_df = monthly_df.withColumnsRenamed({"pct": ACTUAL, "target_pct": TARGET})
    return (
        renamed_df.join(selected_months_df, OPERATOR_MONTH_KEY, "left_semi")
        .unpivot(
            ["operator_id", "tog_type", "aar", "month_no"], metrics, "type_navn", "pct"
        )
        .filter(F.isnotnull("pct"))
        .select("operator_id", "tog_type", "type_navn", "aar", "month_no", "pct")
    )


def get_last_twelve_months(monthly_df: DataFrame, anchors_df: DataFrame) -> DataFrame:
    """Return actuals and targets for the latest twelve anchor months, which may have gaps."""
    return _build_figure(
        monthly_df, anchors_df.filter(F.col("recency") <= SPAN_MONTHS), ACTUAL, TARGET
    )


def year_overlay(monthly_df: DataFrame, anchors_df: DataFrame) -> DataFrame:
    """Return actuals for this year and the preceding years, for a year-over-year overlay chart."""
    next_january = (F.floor(F.col("month_index") / 12) + 1) * 12
    month_indexes = F.sequence(next_january - 12 * OVERLAY_YEARS, next_january - 1)
    return _build_figure(
        monthly_df, _derive_months_from_latest(anchors_df, month_indexes), ACTUAL
    )


def get_same_month_history(monthly_df: DataFrame, anchors_df: DataFrame) -> DataFrame:
    """Return actuals for the latest month and the same calendar month in earlier years."""
    latest_month = F.col("month_index")
    month_indexes = F.sequence(
        latest_month - 12 * (SAME_MONTH_YEARS - 1), latest_month, F.lit(12)
    )
    return _build_figure(
        monthly_df, _derive_months_from_latest(anchors_df, month_indexes), ACTUAL
    )


def compute_breaches_by_span(monthly_df: DataFrame, anchors_df: DataFrame) -> DataFrame:
    """Compute means and breach counts per series for the last and previous twelve anchor months."""
    span = F.when(F.col("recency") <= SPAN_MONTHS, "last_12").otherwise("previous_12")
    spans_df = monthly_df.join(anchors_df, OPERATOR_MONTH_KEY).withColumn("span", span)
    return summarize_target_breaches(
        spans_df, ["operator_id", "tog_type", "span"], "pct", "target_pct"
    )


def compare_recent_to_last_year(values_df: DataFrame) -> DataFrame:
    """Compare each operator's last two months with last year's reported YTD, per stock type."""
    latest_month = F.max("month_index")
    latest_year = F.floor(latest_month / 12)
    # The join key is the month index for monthly values and the year for year-to-date values.
    periods_by_role = {
        "km_latest": (False, latest_month),
        "km_previous": (False, latest_month - 1),
        "km_last_year": (True, latest_year - 1),
    }
    latest_period_cols = {
        "aar": latest_year.cast("int"),
        "month_no": (F.pmod(latest_month, 12) + 1).cast("int"),
    }
    role_rows = [
        {
            **latest_period_cols,
            "role": F.lit(role),
            "is_ytd": F.lit(is_ytd),
            "at": period_key,
        }
        for role, (is_ytd, period_key) in periods_by_role.items()
    ]
    return (
        values_df.withColumns(
            {"is_ytd": F.isnull("month_no"), "at": F.nvl("month_index", "aar")}
        )
        .drop(*latest_period_cols)
        .join(
            aggregate_to_rows(values_df, ["operator_id"], role_rows),
            ["operator_id", "is_ytd", "at"],
        )
        .groupBy("operator_id", "stock_type", *latest_period_cols)
        .agg(
            *(
                max_where("km", F.col("role") == role).alias(role)
                for role in periods_by_role
            )
        )
    )


def rail_target_breaches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean punctuality and months below target for the last and previous twelve months."""
    monthly_df = monthly_punctuality(read_rates(spark, input_dir))
    return compute_breaches_by_span(monthly_df, anchor_months(monthly_df))


def rail_reliability_recent(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare kilometres between failures in the last two months with last year's value."""
    return compare_recent_to_last_year(
        get_reliability_values(read_rates(spark, input_dir))
    )


def rail_reliability_rolling(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the running total and twelve-month moving average of kilometres between failures."""
    monthly_df = get_reliability_values(read_rates(spark, input_dir)).filter(
        F.isnotnull("month_no")
    )
    series = MonthlySeries(["operator_id", "stock_type"], "month_index")
    return monthly_df.withColumns(
        {
            "km_running": series.running_total("km"),
            "km_mean_12": series.moving_average("km", 12),
        }
    ).drop("month_index")
