"""Decode an inbox of workbook files, either in full or incrementally."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.sheets import FILE_KEY_COLUMNS
from fleetgauge.parallel import run_concurrently
from fleetgauge.sources import workbooks
from fleetgauge.sources.divided import PartitionedTable
from fleetgauge.sources.editions import Edition, OutputFolder
from fleetgauge.sources.folders import exists, materialize
from fleetgauge.sources.ledger import SOURCE_FILE_ID
from fleetgauge.sources.tables import RawTable, read_table, table_path

INBOX_TABLE = "workbook_files"
VERSION_KEY = (*FILE_KEY_COLUMNS, "modified_at")

# New deliveries have recent timestamps, so the duplicate check reads only a few monthly partitions.
SEEN_VERSIONS_TABLE = PartitionedTable(
    "versions_seen", "year(modified_at) * 100 + month(modified_at)"
)
DECODED = PartitionedTable("cells")
UNREADABLE = PartitionedTable("quarantine")


def read_inbox(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the distinct file versions from the ``workbook_files`` table or directory tree."""
    if not exists(spark, table_path(input_dir, INBOX_TABLE)):
        inbox_dir = f"{input_dir}/{INBOX_TABLE}"
        return workbooks.read_listed_workbooks(
            inbox_dir, workbooks.list_workbook_tree(spark, inbox_dir)
        )
    files = workbooks.with_origin(read_table(spark, input_dir, INBOX_TABLE))
    return workbooks.fetch_files(
        files, workbooks.select_distinct_origins(files, VERSION_KEY)
    )


def decode_and_store_files(edition: Edition, files: DataFrame) -> DataFrame:
    """Decode each file once into the tables ``cells`` and ``quarantine``, and return the cells."""
    edition.write_split(
        "decoded",
        workbooks.decode_workbooks(files).withColumn(
            "division", DECODED.division_of_row()
        ),
        table=F.when(F.isnull("reason"), DECODED.name).otherwise(UNREADABLE.name),
        columns={
            DECODED.name: [
                *VERSION_KEY,
                "sheet_no",
                "sheet",
                "row_no",
                "col_no",
                "cell",
            ],
            UNREADABLE.name: [*VERSION_KEY, "reason"],
        },
        partition_by=["division"],
    )
    return edition.read(DECODED.name)


def filter_unprocessed_versions(
    incoming: DataFrame, merged_edition: Edition | None
) -> DataFrame:
    """Filter the stored ``incoming`` rows to versions not yet decoded as of ``merged_edition``."""
    if not merged_edition:
        return incoming
    return incoming.join(
        SEEN_VERSIONS_TABLE.lookup(merged_edition, incoming, VERSION_KEY),
        list(VERSION_KEY),
        "left_anti",
    )


def select_newer_versions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each file's latest ``incoming`` version if it is newer than all ``existing`` ones."""
    latest_incoming, latest_existing = (
        df.groupBy(*FILE_KEY_COLUMNS).agg(F.max("modified_at").alias(name))
        for df, name in ((incoming, "modified_at"), (existing, "held_at"))
    )
    is_newer = F.isnull("held_at") | (F.col("modified_at") > F.col("held_at"))
    return (
        latest_incoming.join(latest_existing, list(FILE_KEY_COLUMNS), "left")
        .filter(is_newer)
        .select(*VERSION_KEY)
    )


def union_missing_versions(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Union ``df`` with the rows of ``other_df`` whose version is not already in ``df``."""
    missing_rows = other_df.join(
        df.select(*VERSION_KEY).distinct(), list(VERSION_KEY), "left_anti"
    )
    return df.unionByName(missing_rows.select(*df.columns))


class Inbox:
    """Deliveries in the table or directory ``name`` not yet decoded as of ``merged_edition``."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        name: str,
        merged_edition: Edition | None,
    ):
        self._table = RawTable(spark, input_dir, name, merged_edition)
        inbox_dir = f"{input_dir}/{name}"
        self._tree = (
            inbox_dir if not self._table.exists and exists(spark, inbox_dir) else None
        )

    @cached_property
    def _new_rows(self) -> DataFrame:
        return workbooks.with_origin(self._table.new_rows()).drop(SOURCE_FILE_ID)

    @cached_property
    def _unseen(self) -> DataFrame:
        """Unprocessed versions, each with the location of one copy. Reads no workbook content."""
        if self._tree:
            incoming = workbooks.list_workbook_tree(self._table.spark, self._tree)
        else:
            incoming = materialize(
                workbooks.select_distinct_origins(self._new_rows, VERSION_KEY),
                "arrived-versions",
            )
        return filter_unprocessed_versions(incoming, self._table.merged)

    def has_changed(self) -> bool:
        return (
            not self._unseen.isEmpty() if self._tree else bool(self._table.changed_file)
        )

    def unseen_files(self) -> DataFrame:
        if self._tree:
            return workbooks.read_listed_workbooks(self._tree, self._unseen)
        return workbooks.fetch_files(self._new_rows, self._unseen)

    def take_in(self, edition: Edition) -> DataFrame:
        """Decode new versions, mark them processed and append unreadable ones to ``quarantine``."""
        cells = decode_and_store_files(edition, self.unseen_files())
        write_tasks = [
            partial(UNREADABLE.extend, edition),
            partial(
                SEEN_VERSIONS_TABLE.append, edition, self._unseen.select(*VERSION_KEY)
            ),
            partial(self._table.record, edition),
        ]
        run_concurrently(edition.spark, write_tasks)
        return cells


def workbook_decode(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the inbox into a long-format table of cells; unreadable files go to ``quarantine``."""
    with OutputFolder.for_job(
        spark, "workbook_decode", output_dir
    ).new_edition() as edition:
        return decode_and_store_files(edition, read_inbox(spark, input_dir))
