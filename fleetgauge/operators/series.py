"""Period-over-period changes and moving averages for monthly time series.

Offsets are in calendar months rather than rows, so a missing month yields null instead of shifting
the comparison. Inputs have at most one row per key and month, so the number of months bounds the
size of every window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName, as_column
from fleetgauge.functions.numbers import percent
from fleetgauge.functions.periods import month_index, month_start
from fleetgauge.operators.aggregates import max_where


class MonthlySeries:
    """Window expressions over monthly series partitioned by ``keys``.

    ``index`` numbers calendar months consecutively; by default it is derived from ``period``.
    """

    def __init__(self, keys: Sequence[str], index: ColumnOrName | None = None):
        self.index = month_index("period") if index is None else as_column(index)
        self._window = Window.partitionBy(*keys).orderBy(self.index)

    def previous_observed(self, column: ColumnOrName) -> Column:
        """Return the value from the series' previous row, regardless of gaps."""
        return F.lag(column).over(self._window)

    def earlier(self, column: ColumnOrName, months: int) -> Column:
        """Return the value lagged by exactly ``months`` calendar months."""
        if months == 1:
            is_consecutive = self.previous_observed(self.index) == self.index - 1
            return F.when(is_consecutive, self.previous_observed(column))
        return F.max(column).over(self._window.rangeBetween(-months, -months))

    def period_diff(self, value_col: str, months: int = 1) -> Column:
        """Return the change over ``months`` calendar months."""
        return F.col(value_col) - self.earlier(value_col, months)

    def pct_change(self, value_col: str, months: int = 1) -> Column:
        """Return the percentage change over ``months`` calendar months."""
        return percent(
            self.period_diff(value_col, months), self.earlier(value_col, months)
        )

    def moving_average(self, value_col: str, months: int) -> Column:
        """Return the mean of the last ``months`` calendar months, or null if any lacks a value."""
        frame = self._window.rangeBetween(1 - months, 0)
        return F.when(
            F.count(value_col).over(frame) == months, F.avg(value_col).over(frame)
        )

    def running_total(self, column: ColumnOrName) -> Column:
        """Return the cumulative sum up to and including the current month."""
        return F.sum(column).over(
            self._window.rowsBetween(Window.unboundedPreceding, 0)
        )


def with_net_change(stock: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``net_change``, the month-over-month difference in ``value_col``."""
    return stock.withColumn("net_change", MonthlySeries(keys).period_diff(value_col))


def ytd_change(
    stock: DataFrame, keys: Sequence[str], value_col: str, month: Column
) -> DataFrame:
    """Return each year's row for ``month``, with ``net_change`` since the previous December.

    Years missing either of the two months are excluded.
    """
    flagged = stock.withColumn("_wanted", F.month("period") == month)
    endpoints = flagged.filter(F.col("_wanted") | (F.month("period") == 12))
    series = MonthlySeries(keys)
    follows_december = (
        series.previous_observed(series.index) == F.year("period") * 12 - 1
    )
    change = F.when(
        follows_december, F.col(value_col) - series.previous_observed(value_col)
    )
    changes = endpoints.withColumn("net_change", change)
    return changes.filter(F.col("_wanted") & F.isnotnull("net_change")).drop("_wanted")


def compare_by_calendar_month(
    changes: DataFrame, keys: Sequence[str], year: Column, mean_years: int
) -> DataFrame:
    """Compare ``net_change`` across years for each ``month_no``, without a self-join.

    ``current`` is the change in ``year`` and ``previous`` the change a year earlier. ``mean`` is
    the average over the ``mean_years`` years before ``year``, rounded to an integer. ``observed``
    is true if ``year`` has a row for the month, even one with a null change.
    """
    years_ago = year - F.year("period")
    historical_change = F.when(years_ago.between(1, mean_years), F.col("net_change"))
    return changes.groupBy(*keys, F.month("period").alias("month_no")).agg(
        max_where("net_change", years_ago == 0).alias("current"),
        max_where("net_change", years_ago == 1).alias("previous"),
        F.rint(F.avg(historical_change)).cast("bigint").alias("mean"),
        F.bool_or(years_ago == 0).alias("observed"),
    )


def seasonal_series(
    changes: DataFrame, keys: Sequence[str], year: Column, mean_years: int
) -> DataFrame:
    """Unpivot the series of :func:`compare_by_calendar_month`, dating the mean in ``year - 1``."""
    unpivoted = compare_by_calendar_month(changes, keys, year, mean_years).unpivot(
        [*keys, "month_no"], ["current", "previous", "mean"], "kind", "net_change"
    )
    display_year = F.when(F.col("kind") == "current", year).otherwise(year - 1)
    return unpivoted.filter(F.isnotnull("net_change")).select(
        *keys,
        "kind",
        month_start(display_year, "month_no").alias("period"),
        "net_change"
    )
