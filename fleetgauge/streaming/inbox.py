"""Decode workbook deliveries as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.operators.combine import union_by_name
from fleetgauge.operators.sheets import FILE_KEY_COLUMNS
from fleetgauge.plans.deliveries.inbox import (
    DECODED,
    SEEN_VERSIONS_TABLE,
    UNREADABLE,
    VERSION_KEY,
    decode_and_store_files,
    filter_unprocessed_versions,
)
from fleetgauge.sources.divided import hash_partition_expr
from fleetgauge.sources.editions import Edition, OutputFolder
from fleetgauge.sources.keyed import KeyedTable
from fleetgauge.sources.workbooks import (
    ORIGIN,
    fetch_files,
    select_distinct_origins,
    with_origin,
)
from fleetgauge.streaming.drops import publish_batches

# All senders use the same few file names for a given month, so a batch reads few partitions.
_STATUS = KeyedTable(
    "status_changes",
    hash_partition_expr(["folder", "file_name"], 32),
    keys=FILE_KEY_COLUMNS,
)


def _build_version_status(cells: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Build one status row per newly decoded version, ignoring the file's other versions."""
    readable = cells.groupBy(
        *FILE_KEY_COLUMNS, F.col("modified_at").alias("current_at")
    ).agg(F.count("*").alias("cells"), F.lit(0).alias("unreadable"))
    unreadable = quarantine.select(*FILE_KEY_COLUMNS, F.lit(1).alias("unreadable"))
    return union_by_name(readable, unreadable).withColumn("versions", F.lit(1))


def _deduplicate_versions(batch_df: DataFrame, edition: Edition) -> DataFrame:
    """Return one copy of each file version not seen in earlier batches, and mark it as seen."""
    incoming = edition.write("arrived", select_distinct_origins(batch_df, VERSION_KEY))
    new_versions = filter_unprocessed_versions(incoming, edition.previous)
    SEEN_VERSIONS_TABLE.append(edition, new_versions.drop(ORIGIN))
    return fetch_files(batch_df, new_versions)


def start_workbook_inbox(
    files: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Decode each new version once, and maintain a status row per file.

    Readable versions are appended to ``cells`` and the others to ``quarantine``. Versions are
    deduplicated against a stored table of version keys, so the executors hold no state.
    """

    def write_batch(batch_df: DataFrame, edition: Edition) -> None:
        cells = decode_and_store_files(
            edition, _deduplicate_versions(batch_df, edition)
        )
        statuses = edition.write(
            "new_status", _build_version_status(cells, edition.read("quarantine"))
        )
        for table in (DECODED, UNREADABLE):
            table.extend(edition)
        if edition.previous:
            statuses = statuses.unionByName(
                _STATUS.lookup(edition.previous, statuses, FILE_KEY_COLUMNS)
            )
        updates = statuses.groupBy(*FILE_KEY_COLUMNS).agg(
            F.sum("versions").alias("versions"),
            F.sum("unreadable").alias("unreadable"),
            F.max("current_at").alias("current_at"),
            F.max_by("cells", "current_at").alias("cells"),
        )
        _STATUS.upsert(edition, updates)

    return publish_batches(
        with_origin(files), output_dir, "append", write_batch, interval
    )


def read_inbox_status(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one status row for each file delivered so far."""
    return _STATUS.read(OutputFolder(spark, output_dir).current())
