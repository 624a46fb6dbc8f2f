"""Aggregations with explicit handling of nulls and missing rows, plus a histogram."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName, as_column
from fleetgauge.functions.numbers import percent


def sum_where(value: ColumnOrName, condition: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``; null if no rows match."""
    return F.sum(F.when(condition, as_column(value)))


def known_sum(value: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum the non-null values, optionally filtered by ``condition``; 0 if there are none."""
    return F.zeroifnull(
        F.sum(value) if condition is None else sum_where(value, condition)
    )


def strict_sum(value: ColumnOrName) -> Column:
    """Sum the values, returning null if any of them is null."""
    return F.when(F.bool_and(F.isnotnull(value)), F.sum(value))


def max_where(value: ColumnOrName, condition: Column) -> Column:
    """Return the maximum ``value`` among the rows matching ``condition``."""
    return F.max(F.when(condition, as_column(value)))


def subset_percentage(
    value: ColumnOrName, condition: Column, digits: int | None = None
) -> Column:
    """Return the sum over the rows matching ``condition`` as a percentage of the group total."""
    return percent(known_sum(value, condition), F.sum(value), digits)


def average_growth(value: ColumnOrName) -> Column:
    """Return the range (max - min) of ``value`` divided by the number of non-null observations."""
    return (F.max(value) - F.min(value)) / F.count(value)


def aggregate_to_rows(
    df: DataFrame, keys: Sequence[str], row_specs: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Aggregate once and emit a row per group and spec. Specs map column names to aggregates."""
    structs = [
        F.struct(*(expr.alias(name) for name, expr in spec.items()))
        for spec in row_specs
    ]
    return (
        df.groupBy(*keys)
        .agg(F.array(*structs).alias("_rows"))
        .select(*keys, F.inline("_rows"))
    )


def headline_kpis(
    df: DataFrame,
    keys: Sequence[str],
    scopes: Mapping[str, Column],
    measures: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Sum each measure within each named scope. Scopes may overlap; an empty scope sums to 0."""
    row_specs = [
        {
            "scope": F.lit(scope),
            **{name: known_sum(v, condition) for name, v in measures.items()},
        }
        for scope, condition in scopes.items()
    ]
    return aggregate_to_rows(df, keys, row_specs)


def histogram(df: DataFrame, column: str, bins: int, low: int, high: int) -> DataFrame:
    """Count integers from ``low`` to ``high`` in equal-width bins, including empty bins.

    Bins are right-inclusive, and the first also includes ``low``. Binning uses integer arithmetic,
    so floating-point rounding cannot put a value that lies exactly on an edge in the wrong bin.
    """
    span = max(high - low, 1)
    bin_index = F.expr(
        f"((cast(`{column}` as decimal(20)) - {low}) * {bins} + {span - 1}) div {span}"
    )
    binned = df.select(
        F.greatest(bin_index, F.lit(1)).alias("bin"), F.lit(1).alias("observations")
    )
    all_bins = df.sparkSession.range(1, bins + 1, numPartitions=1).select(
        "id", F.lit(0)
    )
    counts = (
        binned.union(all_bins)
        .groupBy("bin")
        .agg(F.sum("observations").alias("observations"))
    )

    def bin_edge(index: Column) -> Column:
        return index * float(high - low) / bins + float(low)

    return counts.select(
        F.col("bin").cast("int"),
        bin_edge(F.col("bin") - 1).alias("lower_edge"),
        bin_edge(F.col("bin")).alias("upper_edge"),
        "observations",
    )
