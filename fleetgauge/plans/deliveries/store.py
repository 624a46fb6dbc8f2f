"""The merged store of workbook cells, plus a metadata row and normalized counts for each file.

All tables share the same hash partitioning on the file key, and a merge rewrites only the
partitions that contain changed files. Each stored cell has either its raw source file ID or its
delivery timestamp.
"""

from collections.abc import Collection
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.aggregates import known_sum
from fleetgauge.operators.combine import union_by_name
from fleetgauge.operators.sheets import FILE_KEY_COLUMNS, SHEET_KEY_COLUMNS
from fleetgauge.parallel import run_concurrently
from fleetgauge.plans.deliveries import inbox as deliveries
from fleetgauge.plans.deliveries.catalog import CELLS, FILES
from fleetgauge.plans.deliveries.registers import PER_FILE_TRANSFORMS
from fleetgauge.sources.divided import PartitionedTable, hash_partition_expr
from fleetgauge.sources.editions import Edition, OutputFolder
from fleetgauge.sources.folders import drop_materialized, materialize
from fleetgauge.sources.ledger import SOURCE_FILE_ID
from fleetgauge.sources.tables import ExternalMerge, RawTable

KEPT = "kept"
REPLACED = "replaced"
ADDED = "added"

# All senders use the same few file names in a given month. Hashing names and senders separately
# therefore confines even a full month of deliveries to a small fraction of the partitions.
NAME_GROUPS, MAX_SENDER_GROUPS = 32, 512
TARGET_PARTITION_BYTES = 256 << 20

_DELIVERED_AT = "_delivered_at"
_FILE_SORT_COLUMNS = ("folder", "file_name", "sender_id")


def compute_file_stats(cells: DataFrame) -> DataFrame:
    """Count the sheets, cells and characters in each stored file, ignoring empty cells.

    ``digest`` is a checksum of all the file's cells, and ``modified_at`` is null for a raw file.
    """
    cell_length = F.length("cell")
    cell_hash = F.xxhash64(*SHEET_KEY_COLUMNS, "row_no", "col_no", "cell")
    sheet_stats = cells.groupBy(*SHEET_KEY_COLUMNS, _DELIVERED_AT).agg(
        F.count_if(cell_length > 0).alias("cells"),
        known_sum(cell_length).alias("chars"),
        # Include a sum because cells duplicated across two raw files cancel out under XOR.
        F.xxhash64(F.bit_xor(cell_hash), F.sum(F.shiftright(cell_hash, 32))).alias(
            "digest"
        ),
    )
    return sheet_stats.groupBy(
        *FILE_KEY_COLUMNS, F.col(_DELIVERED_AT).alias("modified_at")
    ).agg(
        F.count_if(F.col("cells") > 0).alias("sheets"),
        F.sum("cells").alias("cells"),
        F.sum("chars").alias("chars"),
        F.bit_xor("digest").alias("digest"),
    )


def _get_files_table(
    previous_edition: Edition | None, raw: RawTable
) -> PartitionedTable:
    """Return the files table. The raw data size at the first merge fixes its partition count."""
    if previous_edition:
        return PartitionedTable(
            FILES, previous_edition.tables[FILES]["division"], _FILE_SORT_COLUMNS
        )
    total_bytes = raw.new.agg(known_sum("length")).first()[0]
    num_sender_groups = min(
        1 + total_bytes // (NAME_GROUPS * TARGET_PARTITION_BYTES), MAX_SENDER_GROUPS
    )
    name_expr = hash_partition_expr(["folder", "file_name"], NAME_GROUPS)
    sender_expr = hash_partition_expr(["sender_id"], num_sender_groups)
    return PartitionedTable(
        FILES, f"{name_expr} + {NAME_GROUPS} * {sender_expr}", _FILE_SORT_COLUMNS
    )


def _join_on_file_key(
    rows: DataFrame, files: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return rows.join(files.select(*FILE_KEY_COLUMNS), list(FILE_KEY_COLUMNS), how)


def _transform_changed_files(
    edition: Edition, files: PartitionedTable, partitions: Collection[str]
) -> None:
    """Write normalized rows for files whose cells changed, and list those files in ``tidied``."""
    current_files = files.read(edition, partitions)
    join_keys = [*FILE_KEY_COLUMNS, "cells", "digest"]
    previous_files = (
        files.read(edition.previous, partitions)
        if edition.previous
        else current_files.limit(0)
    )
    changed_files = edition.write(
        "tidied",
        current_files.join(previous_files, join_keys, "left_anti").select(
            *FILE_KEY_COLUMNS
        ),
    )
    cells = replace(files, name=CELLS).read(edition, partitions)
    # Every file is new on the first merge, so skip a join that each transform would repeat.
    cells = (
        _join_on_file_key(cells, changed_files)
        if edition.previous
        else cells.dropna(subset=list(FILE_KEY_COLUMNS))
    )
    filter_unchanged = partial(
        _join_on_file_key,
        files=current_files.join(previous_files, join_keys, "left_semi"),
    )

    def transform_and_write(table_name: str) -> None:
        rows = PER_FILE_TRANSFORMS[table_name](
            cells.drop(SOURCE_FILE_ID, _DELIVERED_AT)
        )
        replace(files, name=table_name).replace(
            edition, rows, partitions, keep=filter_unchanged
        )

    run_concurrently(
        edition.spark,
        [
            partial(transform_and_write, table_name)
            for table_name in PER_FILE_TRANSFORMS
        ],
    )


def _merge_files(edition: Edition, raw: RawTable, incoming_cells: DataFrame) -> None:
    """Apply raw file changes and upsert the newer file versions in ``incoming_cells``."""
    previous_edition = edition.previous
    raw_cells = raw.new_rows()
    files_table = _get_files_table(previous_edition, raw)
    new_raw_files = materialize(
        raw_cells.select(SOURCE_FILE_ID, *FILE_KEY_COLUMNS).distinct(), "raw-workbooks"
    )
    incoming_versions = materialize(
        incoming_cells.select(*deliveries.VERSION_KEY).distinct(), "offered-versions"
    )
    existing_versions = (
        files_table.lookup(previous_edition, incoming_versions, FILE_KEY_COLUMNS)
        if previous_edition
        else incoming_versions.limit(0)
    )
    accepted_versions = edition.write(
        "accepted",
        deliveries.select_newer_versions(incoming_versions, existing_versions),
    )
    partitions = (
        files_table.divisions_of(union_by_name(new_raw_files, accepted_versions))
        | raw.gone_divisions
    )

    delivered_files = accepted_versions
    raw_files = new_raw_files
    if previous_edition:
        existing_files = files_table.read(previous_edition, partitions)
        delivered_files = union_by_name(
            accepted_versions, existing_files.filter(F.col("action") != KEPT)
        )
        raw_files = union_by_name(
            new_raw_files, existing_files.filter(F.col("action") != ADDED)
        )
    accepted_cells = incoming_cells.join(
        accepted_versions, list(deliveries.VERSION_KEY), "left_semi"
    )
    cells_table = replace(
        files_table,
        name=CELLS,
        sort_by=(*_FILE_SORT_COLUMNS, "sheet", "row_no", "col_no"),
    )
    cells_table.replace(
        edition,
        union_by_name(
            _join_on_file_key(raw_cells, delivered_files, "left_anti"),
            accepted_cells.withColumnRenamed("modified_at", _DELIVERED_AT),
        ),
        partitions,
        keep=lambda existing_cells: _join_on_file_key(
            raw.without_gone(existing_cells), accepted_versions, "left_anti"
        ),
    )

    replaced_flags = raw_files.select(
        *FILE_KEY_COLUMNS, F.lit(REPLACED).alias("action")
    ).distinct()
    action = F.when(F.isnull("modified_at"), KEPT).otherwise(
        F.nvl("action", F.lit(ADDED))
    )
    file_stats = compute_file_stats(cells_table.read(edition, partitions)).join(
        replaced_flags, list(FILE_KEY_COLUMNS), "left"
    )
    write_tasks = [
        partial(
            files_table.replace,
            edition,
            file_stats.withColumn("action", action),
            partitions,
        ),
        partial(
            raw.record,
            edition,
            new_raw_files.select(SOURCE_FILE_ID, files_table.division_of_row()),
        ),
    ]
    run_concurrently(edition.spark, write_tasks)
    _transform_changed_files(edition, files_table, partitions)
    drop_materialized(new_raw_files, incoming_versions)


def merge_inbox(output: OutputFolder, input_dir: str) -> Edition:
    """Merge the input folder's changes into the cells in ``output`` and return their edition."""
    spark, edition = output.spark, output.begin()
    raw = RawTable(spark, input_dir, CELLS, edition.previous)
    inbox = deliveries.Inbox(spark, input_dir, deliveries.INBOX_TABLE, edition.previous)
    external_merge = ExternalMerge(edition, input_dir, CELLS)
    if edition.previous and not (
        external_merge.new_parts or inbox.has_changed() or raw.changed_file
    ):
        return edition.previous
    incoming_cells = inbox.take_in(edition).drop("sheet_no")
    if external_merge.new_parts:
        external_cells = external_merge.new_rows().withColumnRenamed(
            _DELIVERED_AT, "modified_at"
        )
        incoming_cells = deliveries.union_missing_versions(
            incoming_cells, external_cells.filter(F.isnull(SOURCE_FILE_ID))
        )
    _merge_files(edition, raw, incoming_cells)
    return output.publish(edition)


def workbook_inbox_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``sheet_cells`` with the inbox merged in, and return each file's merge result.

    A file's latest readable version fully replaces the stored file, so cells removed by a
    correction are deleted. Older or unreadable versions have no effect, in this or any later run.
    All other files mirror the current raw cells, and ``action`` is relative to those raw cells.

    Each version is decoded once, only files whose cells changed are transformed, and a run with no
    new input writes nothing. ``quarantine`` accumulates unreadable versions across runs.
    """
    output = OutputFolder.for_job(spark, "workbook_inbox_merge", output_dir)
    files = merge_inbox(output, input_dir).read(FILES)
    return files.select(*FILE_KEY_COLUMNS, "action", "sheets", "cells", "chars")
