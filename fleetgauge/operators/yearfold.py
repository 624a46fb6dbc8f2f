"""Pack monthly series into one row per year.

A cube may contain duplicate cells, and deduplicating them directly would shuffle every cell.
Packing a series' twelve months into one row deduplicates map-side in a plain hash aggregate, and
leaves up to twelve times fewer rows to shuffle, label and aggregate. Rows are unpacked into months
only at the end.

A cell takes about two bytes on disk and a packed row about two hundred in memory, so tasks that
Spark sizes by input bytes exceed their memory on a large cube. Such cubes are repartitioned by
series to a target row count per task before packing; see :func:`estimate_pack_tasks`.

In addition to its keys, a packed row has ``YEAR``, an array of twelve ``VALUES`` and ``REPORTED``,
a bitmask of the months that had a row (January is the least significant bit).
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.periods import month_start
from fleetgauge.operators.aggregates import aggregate_to_rows
from fleetgauge.sources.folders import input_size_exceeds

YEAR = "fold_year"
VALUES = "fold_values"
REPORTED = "fold_reported"

ROWS_PER_TASK_SETTING = "spark.fleetgauge.foldRowsPerTask"
ROWS_PER_TASK = 1_000_000
# Skip the row count for inputs too small to need repartitioning even at this row density.
_ROWS_PER_BYTE = 4


def _build_month_array(sql_template: str) -> Column:
    """Build an array from a SQL template, with ``{slot}`` ranging from 0 (January) to 11."""
    return F.expr(
        f"array({', '.join(sql_template.format(slot=slot) for slot in range(12))})"
    )


def estimate_pack_tasks(cells: DataFrame) -> int | None:
    """Return the task count for packing, or ``None`` if there are already few rows per core."""
    spark = cells.sparkSession
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
    row_threshold = 2 * rows_per_task * spark.sparkContext.defaultParallelism
    if (
        input_size_exceeds(cells, row_threshold // _ROWS_PER_BYTE)
        and (row_count := cells.count()) > row_threshold
    ):
        return row_count // rows_per_task
    return None


def pack_years(
    cells: DataFrame,
    keys: Sequence[str],
    year: Column,
    month: Column,
    value_col: str,
    *extra_cols: str,
    tasks: int | None = None,
    together: Sequence[str] = (),
) -> DataFrame:
    """Pack cells into one row per ``keys`` and year. Each of ``extra_cols`` also becomes an array.

    Rows with the same keys and month are deduplicated, and rows with a null month are ignored.
    ``together`` is a subset of the keys to partition the result by. If ``tasks`` is set, the cells
    are repartitioned into that many partitions before packing.
    """
    month_arrays = (
        _build_month_array(f"max(`{column}`) FILTER (WHERE _slot = {{slot}})").alias(
            name
        )
        for column, name in zip(
            (value_col, *extra_cols), (VALUES, *extra_cols), strict=True
        )
    )
    indexed = cells.select(
        *keys, year.alias(YEAR), (month - 1).alias("_slot"), value_col, *extra_cols
    )
    if tasks:
        indexed = indexed.repartition(tasks, *(together or (*keys, YEAR)))
    packed = (
        indexed.groupBy(*keys, YEAR)
        .agg(*month_arrays, F.expr("bit_or(shiftleft(1, _slot))").alias(REPORTED))
        .filter(F.isnotnull(REPORTED))
    )
    return packed.repartition(*together) if together and not tasks else packed


def drop_months(packed: DataFrame, month_mask: Column) -> DataFrame:
    """Remove the months whose bits are set in ``month_mask``, and drop rows with no months left."""
    remaining_values = _build_month_array(
        f"if(getbit({REPORTED}, {{slot}}) = 1, {VALUES}[{{slot}}], null)"
    )
    return (
        packed.withColumn(
            REPORTED, F.col(REPORTED).bitwiseAND(F.bitwise_not(month_mask))
        )
        .filter(F.col(REPORTED) != 0)
        .withColumn(VALUES, remaining_values)
    )


def sum_packed(packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up packed series to the coarser ``keys``, summing month by month."""
    return packed.groupBy(*keys, YEAR).agg(
        _build_month_array(f"sum({VALUES}[{{slot}}])").alias(VALUES),
        F.bit_or(REPORTED).alias(REPORTED),
    )


def unpack_years(packed: DataFrame, value_col: str, *extra_cols: str) -> DataFrame:
    """Return one row per reported month, with ``period`` and ``value_col``. Keeps partitioning."""
    return (
        packed.select("*", F.posexplode(VALUES).alias("_slot", value_col))
        .filter(F.getbit(REPORTED, "_slot") == 1)
        .withColumns({column: F.get(column, "_slot") for column in extra_cols})
        .withColumn("period", month_start(YEAR, F.col("_slot") + 1))
        .drop(YEAR, VALUES, REPORTED, "_slot")
    )


def aggregate_months(
    packed: DataFrame,
    keys: Sequence[str],
    build_aggs: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Aggregate packed rows per ``keys`` and month, unpacking only the result.

    ``build_aggs`` receives a month's value, which is null where a series has none. All twelve
    months of every year with rows are returned, as ``period``.
    """
    monthly_aggs = [
        {
            "period": month_start(YEAR, F.lit(slot + 1)),
            **build_aggs(F.col(VALUES)[slot]),
        }
        for slot in range(12)
    ]
    return aggregate_to_rows(packed, [*keys, YEAR], monthly_aggs).drop(YEAR)
