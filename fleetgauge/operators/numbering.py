"""Distributed row numbering for groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName
from fleetgauge.sources.folders import checkpoint_to_shared_folder


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group; tied rows get consecutive numbers.

    ``row_number`` would process a whole group in one task. Instead, a range sort distributes the
    rows evenly, each partition numbers its own rows, and the window only sees one count per group
    and partition. The sort is checkpointed because its range boundaries are sampled and both
    downstream passes must see the same partitions. Keys must not be null.
    """
    # Break ties by input position so that even identical rows are spread across partitions.
    with_row_id = df.withColumn("_origin", F.monotonically_increasing_id())
    sorted_df = with_row_id.orderBy(*keys, *order_by, "_origin")
    checkpointed = checkpoint_to_shared_folder(
        sorted_df.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    offset_keys = [*keys, "_slice"]
    counts = checkpointed.groupBy(*offset_keys).agg(
        F.count("*").alias("_rows"), F.max("_position").alias("_last")
    )
    cumulative_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = counts.select(
        *offset_keys, (cumulative_count - F.col("_last")).alias("_shift")
    )
    row_number = F.col("_position") + F.col("_shift")
    return checkpointed.join(offsets, offset_keys).select(
        *df.columns, row_number.alias(output_col)
    )
