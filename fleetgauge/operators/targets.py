"""Compare actuals with forecasts and targets."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import ratio
from fleetgauge.functions.periods import decimal_year
from fleetgauge.operators.aggregates import max_where
from fleetgauge.operators.combine import union_with_source
from fleetgauge.operators.series import MonthlySeries


def actual_vs_forecast(
    stock: DataFrame,
    forecast: DataFrame,
    keys: Sequence[str],
    value: str,
    latest_period: Column,
    december_day: int,
) -> DataFrame:
    """Return up to four actual and forecast data points per key.

    Actuals cover the previous December and the latest period; forecasts cover the end of the
    current year and the next. ``stock`` has a ``period`` and ``forecast`` a year, ``aar``; both are
    summed per point. ``december_day`` is the day of the month used for December periods in
    ``stock``. On forecast rows, ``gap`` is the forecast minus the latest actual.
    """
    current_year = F.year(latest_period)

    def december_date(year: Column) -> Column:
        return F.make_date(year, F.lit(12), F.lit(december_day))

    actual_rows = stock.filter(
        F.col("period").isin(december_date(current_year - 1), latest_period)
    )
    forecast_rows = forecast.filter(F.col("aar").isin(current_year, current_year + 1))
    points = union_with_source(
        {
            "actual": actual_rows.select(*keys, "period", F.col(value).cast("double")),
            "forecast": forecast_rows.select(
                *keys, december_date(F.col("aar")).alias("period"), value
            ),
        },
        "kind",
    )
    is_actual = F.col("kind") == "actual"
    latest_actual = max_where(value, is_actual & (F.col("period") == latest_period))
    return (
        points.groupBy(*keys, "kind", "period")
        .agg(F.sum(value).alias(value))
        .withColumn(
            "gap",
            F.when(
                ~is_actual, F.col(value) - latest_actual.over(Window.partitionBy(*keys))
            ),
        )
    )


@dataclass(frozen=True)
class GrowthCurve:
    """Continuous growth at annual ``rate`` from ``base`` a month at the start of ``base_year``."""

    base: float
    rate: float
    base_year: int

    def expected(self, period_col: str) -> Column:
        """Return the curve's value for a month, rounded to an integer."""
        elapsed_years = decimal_year(period_col) - self.base_year
        return F.rint(self.base * F.exp(self.rate * elapsed_years)).cast("bigint")


def curve_deviation(
    series: MonthlySeries, actual_col: str, expected_col: str
) -> Column:
    """Return the percentage by which cumulative actuals exceed cumulative expected values."""
    return (
        ratio(series.running_total(actual_col), series.running_total(expected_col)) - 1
    ) * 100


def is_breach(actual_col: str, target_col: str) -> Column:
    """Check whether the actual is strictly below its target; null (no breach) if either is null."""
    return F.col(actual_col) < F.col(target_col)


def summarize_target_breaches(
    rates: DataFrame, keys: Sequence[str], actual_col: str, target_col: str
) -> DataFrame:
    """Compute the mean actual and the breach count per group, ignoring rows with a null actual."""
    return (
        rates.filter(F.isnotnull(actual_col))
        .groupBy(*keys)
        .agg(
            F.count(actual_col).cast("int").alias("months"),
            F.avg(actual_col).alias(f"mean_{actual_col}"),
            F.count(target_col).cast("int").alias("months_compared"),
            F.count_if(is_breach(actual_col, target_col)).cast("int").alias("breaches"),
        )
    )
