"""Row selection: deduplication, per-group extremes, latest periods and quarantining."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName


def latest(df: DataFrame, column: ColumnOrName) -> Column:
    """Return the global maximum of ``column`` as a scalar subquery that Spark evaluates once."""
    return df.agg(F.max(column)).scalar()


def global_min(df: DataFrame, column: ColumnOrName) -> Column:
    """Return the global minimum of ``column`` as a scalar subquery that Spark evaluates once."""
    return df.agg(F.min(column)).scalar()


def _top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    rank: Column,
    n: int,
) -> DataFrame:
    """Keep the top ``n`` ranks per group. Spark also limits map-side, so hot keys shrink early."""
    ranked = df.withColumn(
        "_rank", rank.over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col("_rank") <= n)


def dedupe_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key. ``order_by`` must break all ties for a deterministic result."""
    return _top_n_per_group(df, keys, order_by, F.row_number(), 1).drop("_rank")


def filter_extreme_rows(
    df: DataFrame, keys: Sequence[str], value_col: str, largest: bool = True
) -> DataFrame:
    """Keep the rows with their group's maximum (or minimum) value, including ties."""
    order_by = F.desc_nulls_last(value_col) if largest else F.asc_nulls_last(value_col)
    return _top_n_per_group(df, keys, [order_by], F.rank(), 1).drop("_rank")


def trailing_periods(
    df: DataFrame, keys: Sequence[str], period_col: str, n: int
) -> DataFrame:
    """Keep each group's last ``n`` observed periods; ``recency`` is 1 for the latest."""
    recent_rows = _top_n_per_group(df, keys, [F.desc(period_col)], F.dense_rank(), n)
    return recent_rows.withColumnRenamed("_rank", "recency")


def period_of_extreme(period_col: str, value_col: str, largest: bool = True) -> Column:
    """Aggregate to the earliest period with the maximum (or minimum) value; expects no nulls."""
    sort_key = -F.col(value_col) if largest else F.col(value_col)
    return F.min(F.struct(sort_key, period_col))[period_col]


def quarantine_rows(
    df: DataFrame, is_rejected: Column, reason: Column | str
) -> DataFrame:
    """Return the rejected rows with all their columns and a ``reason``, ready to be written.

    Each input file usually has only a few, so the result is rebalanced to avoid writing one small
    file per task.
    """
    return df.filter(is_rejected).withColumn("reason", F.lit(reason)).hint("rebalance")
