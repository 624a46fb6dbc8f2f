"""Track which files of an input table have been ingested, in order to detect changes."""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.sources import folders
from fleetgauge.sources.editions import Edition

# Lineage column holding the ID of the raw file that a stored row came from.
SOURCE_FILE_ID = "_source"

_FILE_STATE_COLUMNS = ["path", "length", "modified_ms"]
_SCHEMA = f"path string, length long, modified_ms long, {SOURCE_FILE_ID} long, divisions array<string>"


def source_file_id() -> Column:
    """Return a column that identifies each scanned row's source file by a hash of its path."""
    return F.xxhash64("_metadata.file_path").alias(SOURCE_FILE_ID)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the path, size, mtime and ID of each file a scan would read, without opening any."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        "path",
        F.col("_metadata.file_size").alias("length"),
        F.unix_millis("_metadata.file_modification_time").alias("modified_ms"),
        source_file_id(),
    ).coalesce(spark.sparkContext.defaultParallelism)


def fingerprint(files: DataFrame) -> str:
    """Fingerprint a file listing or ledger to detect added, modified or deleted files."""
    count, digest = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*_FILE_STATE_COLUMNS))
    ).first()
    return f"{count} files, digest {digest}"


def _collect_paths(files: DataFrame) -> list[str]:
    """Collect the sorted paths. Scanning these files would hold the same list on the driver."""
    return sorted(path for (path,) in files.select("path").collect())


def _collect_partitions(files: DataFrame) -> set[str]:
    return {
        name for (name,) in files.select(F.explode("divisions")).distinct().collect()
    }


class FileLedger:
    """Compares the files at ``path`` with the ledger ``table`` in the ``last_merge`` edition.

    A modified file appears in both ``gone`` and ``new``. If ``path`` doesn't exist, the whole table
    is treated as archived and no changes are reported.
    """

    def __init__(
        self, spark: SparkSession, path: str, table: str, last_merge: Edition | None
    ):
        self.table = table
        self.merged = last_merge
        self.exists = folders.exists(spark, path)
        self._known = (
            last_merge.scan(table)
            if last_merge
            else spark.read.schema(_SCHEMA).parquet()
        )
        listing_df = (
            list_files(spark, path) if self.exists else self._known.drop("divisions")
        )
        self.new = listing_df.join(self._known, _FILE_STATE_COLUMNS, "left_anti")
        self.gone = self._known.join(listing_df, _FILE_STATE_COLUMNS, "left_anti")

    @cached_property
    def changed_file(self) -> str | None:
        """The path of one added, modified or deleted file, or ``None`` if nothing changed."""
        changed_df = self.new.select("path").union(self.gone.select("path"))
        return changed_df.agg(F.min("path")).first()[0]

    @cached_property
    def new_paths(self) -> list[str]:
        return _collect_paths(self.new)

    def unchanged_paths(self, partitions: Collection[str]) -> list[str]:
        """Return the paths of unchanged files that have rows in any of ``partitions``."""
        in_partitions = F.exists(
            "divisions", lambda partition: partition.isin(sorted(partitions))
        )
        return _collect_paths(self.without_gone(self._known).filter(in_partitions))

    def new_divisions(self, ledger_df: DataFrame) -> set[str]:
        """Return the partitions affected by new files, given the ledger from :meth:`record`."""
        return _collect_partitions(
            ledger_df.join(self.new, SOURCE_FILE_ID, "left_semi")
        )

    @cached_property
    def gone_divisions(self) -> set[str]:
        """The partitions of the stored table that contain rows from deleted or modified files."""
        return _collect_partitions(self.gone) if self.merged else set()

    def without_gone(self, df: DataFrame) -> DataFrame:
        """Drop rows from deleted or modified files. Rows without a source file are kept."""
        return df.join(self.gone, SOURCE_FILE_ID, "left_anti").select(*df.columns)

    def record(
        self, edition: Edition, file_partitions: DataFrame | None = None
    ) -> DataFrame:
        """Write the ledger. ``file_partitions`` holds (file ID, partition) pairs for new files."""
        new_df = self.new
        if file_partitions is not None:
            by_file = (
                file_partitions.toDF(SOURCE_FILE_ID, "division")
                .distinct()
                .groupBy(SOURCE_FILE_ID)
            )
            partitions_df = by_file.agg(F.collect_list("division").alias("divisions"))
            new_df = new_df.join(partitions_df, SOURCE_FILE_ID, "left")
        ledger_df = self.without_gone(self._known).unionByName(
            new_df, allowMissingColumns=True
        )
        return edition.write(self.table, ledger_df.hint("rebalance"))
