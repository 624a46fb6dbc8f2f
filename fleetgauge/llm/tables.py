"""Helpers for materializing intermediate tables in shared storage and for skew-tolerant joins."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.sources.folders import materialize

BROADCAST_BYTES_SETTING = "spark.fleetgauge.broadcastBytes"
BROADCAST_BYTES = 16 << 20
SALT_BUCKETS = 4096


def materialize_with_row_ids(
    df: DataFrame, purpose: str, column: str = "row"
) -> DataFrame:
    """Add a unique row id and materialize ``df`` so that recomputation cannot change the ids."""
    return materialize(df.withColumn(column, F.monotonically_increasing_id()), purpose)


def is_broadcastable(df: DataFrame) -> bool:
    """Measure ``df`` and return whether it fits within the broadcast threshold.

    Assumes that all columns are numeric, string or binary.
    """
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES))
    )
    row_bytes = F.lit(8 * (1 + len(df.columns)))
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``df``, whose join keys may be arbitrarily skewed, to a materialized ``lookup_df``.

    A small lookup table is broadcast. Otherwise ``df`` is salted by a hash of its ``salt_by``
    column, and each lookup row is replicated only to the salt values that occur with its key.
    """
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)
    salted = df.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(SALT_BUCKETS)))
    # Force a sort-merge join: Spark uses compressed file sizes and might still broadcast one side.
    salted_lookup = (
        salted.select(*on, "salt").distinct().join(lookup_df.hint("merge"), list(on))
    )
    return salted.join(salted_lookup, [*on, "salt"], how).drop("salt")


def join_on_key(
    docs: DataFrame, key: Column, results: DataFrame, how: str
) -> DataFrame:
    """Join ``docs`` to per-``key`` ``results``, whose columns replace any of the same name.

    Only duplicate rows share a key. ``results`` must be materialized so that adaptive query
    execution can split the skewed partitions caused by heavily duplicated rows.
    """
    join_col = f"key_{uuid.uuid4().hex}"
    result_cols = [column for column in results.columns if column != "key"]
    keyed = docs.withColumn(join_col, key).drop(*result_cols)
    return keyed.join(results.withColumnRenamed("key", join_col), join_col, how).drop(
        join_col
    )


def anti_join_on_key(docs: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` to the materialized ``keys``, broadcast if small to avoid a shuffle."""
    return join_on_key(
        docs, key, F.broadcast(keys) if is_broadcastable(keys) else keys, "left_anti"
    )
