"""Load workbook files as binary data and decode them into a long-format table of cells."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge.sources import trees, xlsx
from fleetgauge.sources.folders import materialize

# Pickle these modules by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(trees)
cloudpickle.register_pickle_by_value(xlsx)

# Compressed size greatly understates decoding time, so tasks are sized by file count.
FILES_PER_TASK = 2_000
ORIGIN = "origin"


def _task_count(files: DataFrame) -> int:
    file_count = files.count()
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return max(1, min(file_count, parallelism), -(-file_count // FILES_PER_TASK))


def _list_tree(spark: SparkSession, root: str) -> DataFrame:
    """List every file's ``path`` and ``modified_at``, traversing breadth-first on the executors."""
    entry_schema = from_arrow_schema(trees.ENTRY, prefer_timestamp_ntz=True)
    levels = []
    pending_df = spark.range(1).select(F.lit("").alias("path"))
    while not pending_df.isEmpty():
        repartitioned_df = pending_df.repartition(_task_count(pending_df), "path")
        entries_df = repartitioned_df.mapInArrow(
            partial(trees.list_folders, root), entry_schema
        )
        levels.append(materialize(entries_df, "listing"))
        pending_df = levels[-1].where("is_folder").select("path")
    return reduce(DataFrame.union, levels).where("NOT is_folder").drop("is_folder")


def list_workbook_tree(spark: SparkSession, root: str) -> DataFrame:
    """List every file in ``root/<sender_id>/<folder>/`` with its path, name and modification time.

    The folder may be nested, as in ``Tog/2024``. If the first path segment is not numeric, it is
    treated as part of the folder and ``sender_id`` is 0. ``modified_at`` is in UTC.
    """
    segments = F.split("path", "/")
    sender_id = F.when(F.col("path").rlike("^[0-9]+/"), segments[0].try_cast("bigint"))
    start = F.when(sender_id.isNull(), 1).otherwise(2)
    return _list_tree(spark, root).select(
        F.zeroifnull(sender_id).alias("sender_id"),
        F.array_join(F.slice(segments, start, F.size(segments) - start), "/").alias(
            "folder"
        ),
        F.element_at(segments, -1).alias("file_name"),
        "modified_at",
        "path",
    )


def read_listed_workbooks(root: str, listing_df: DataFrame) -> DataFrame:
    """Read files listed by :func:`list_workbook_tree` into the ``workbook_files`` schema."""
    schema = StructType(list(listing_df.schema)).add("file_bytes", "binary")
    repartitioned_df = listing_df.repartition(_task_count(listing_df), "path")
    read_batches = partial(trees.read_files, root, xlsx.ZIP_SIGNATURE)
    return repartitioned_df.mapInArrow(read_batches, schema).drop("path")


def with_origin(df: DataFrame) -> DataFrame:
    """Add each row's source Parquet file and row index to a batch or streaming file scan."""
    return df.withColumn(
        ORIGIN, F.concat_ws(" ", "_metadata.file_path", "_metadata.row_index")
    )


def select_distinct_origins(files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct ``keys`` with one origin each, without reading the file contents."""
    return files.groupBy(*keys).agg(F.min(ORIGIN).alias(ORIGIN))


def fetch_files(files: DataFrame, origins_df: DataFrame) -> DataFrame:
    """Return the files that match ``origins_df``, repartitioned evenly for decoding.

    File contents are shuffled once and never sorted. Duplicate files are also spread across tasks.
    """
    num_tasks = _task_count(files)
    keys_df = (
        origins_df.select(ORIGIN).repartition(num_tasks, ORIGIN).hint("shuffle_hash")
    )
    # Catalyst would push a semi-join below the repartition, shuffling the file contents twice.
    return files.repartition(num_tasks, ORIGIN).join(keys_df, ORIGIN).drop(ORIGIN)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode ``file_bytes`` into one row per non-empty cell, repeating the other columns.

    A file that yields no cells gets a single row with ``reason`` as its only decoded field, so one
    pass finds both the cells and the invalid files. A task holds one batch of cells at a time.
    """
    fields = (
        files.drop("file_bytes").schema.fields
        + from_arrow_schema(xlsx.DECODED_FIELDS).fields
    )
    return files.mapInArrow(xlsx.decode_batches, StructType(fields))
