"""Schemas and readers for input tables, each stored as a ``<name>.parquet`` file or folder."""

import json
from collections.abc import Collection, Mapping, Sequence
from functools import lru_cache
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.sources import folders
from fleetgauge.sources.editions import Edition, OutputFolder
from fleetgauge.sources.ledger import (
    SOURCE_FILE_ID,
    FileLedger,
    fingerprint,
    list_files,
    source_file_id,
)

_CUBE_SCHEMA = (
    "distrikt bigint, omraade string, biltype string, brug string, driv string, tid string, "
    "indhold bigint, hentet timestamp_ntz"
)
_WORKBOOK_SCHEMA = (
    "sender_id bigint, folder string, file_name string, modified_at timestamp_ntz, "
    "file_bytes binary"
)

SCHEMAS = {
    "stock_cube": _CUBE_SCHEMA,
    "registration_cube": _CUBE_SCHEMA,
    "cube_revisions": _CUBE_SCHEMA,
    "codebook": "dimension string, code string, label string",
    "sheet_cells": (
        "sender_id bigint, folder string, file_name string, sheet string, row_no int, "
        "col_no int, cell string"
    ),
    "workbook_files": _WORKBOOK_SCHEMA,
    "charger_workbooks": _WORKBOOK_SCHEMA,
    "report_pages": "sender_id bigint, doc_name string, page_no int, page_text string",
    "rail_rates": (
        "operator_id bigint, dataset string, tog_type string, type_navn string, aar int, "
        "maaned string, vaerdi double"
    ),
    "charger_outlets": (
        "site_id bigint, export_name string, yearmonthshort timestamp_ntz, region_navn string, "
        "omraade string, distrikt bigint, pwr_range string, sum_af_outlets string"
    ),
    "projections": (
        "distrikt bigint, file_name string, sektor string, type_navn string, underkat string, "
        "drivmiddel string, aar int, vaerdi double"
    ),
    "run_log": "distrikt bigint, rapport string, aarmd string, koersels_dato timestamp_ntz",
    "link_pages": "url string, html string",
}

# Input tables that a job can update incrementally.
MAINTAINED_TABLES = ("stock_cube", "sheet_cells", "charger_outlets")


class SchemaMismatchError(ValueError):
    """An input table is missing a declared column or stores it with a different type."""


class UnmergedInputError(RuntimeError):
    """A table's raw files have changed since the job that maintains it last ingested them."""


def table_path(input_dir: str, name: str) -> str:
    return f"{input_dir}/{name}.parquet"


def column_names(name: str) -> list[str]:
    return [column.split()[0] for column in SCHEMAS[name].split(", ")]


def _require_columns(name: str, df: DataFrame) -> None:
    """Check that ``df`` has the declared columns and types.

    Timestamps are accepted with or without a time zone, since that depends on the writer.
    """
    actual_types = {column.lower(): dtype for column, dtype in df.dtypes}
    expected_types = {
        f.name: f.dataType.simpleString() for f in StructType.fromDDL(SCHEMAS[name])
    }
    mismatches = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in expected_types.items()
        if actual_types.get(column) not in (dtype, dtype.removesuffix("_ntz"))
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")


def _validate_file_schemas(
    spark: SparkSession, name: str, paths: Sequence[str], **options: str
) -> None:
    """Raise :class:`SchemaMismatchError` for mismatched types or missing columns.

    Reading with the declared schema alone would return nulls for a renamed column. If it is renamed
    in only some files, their schemas differ. Only then is the data scanned, to validate one file
    for each distinct set of populated columns.
    """

    def read_inferred(*files: str, merge_schema: bool = False) -> DataFrame:
        return spark.read.options(**options).parquet(*files, mergeSchema=merge_schema)

    merged_df = read_inferred(*paths, merge_schema=True)
    _require_columns(name, merged_df)
    has_extra_columns = len(merged_df.columns) > len(column_names(name))
    if has_extra_columns and len(merged_df.columns) > len(
        read_inferred(*paths).columns
    ):
        populated = F.array(
            *(F.count(F.col(f"`{column}`")) > 0 for column in merged_df.columns)
        )
        files = merged_df.groupBy(F.col("_metadata.file_path").alias("file")).agg(
            populated.alias("kind")
        )
        for _, file in files.groupBy("kind").agg(F.min("file")).toLocalIterator():
            _require_columns(
                name, read_inferred(folders.literal_pattern(unquote(file)))
            )


@lru_cache(maxsize=256)
def _validate_schema_cached(
    spark: SparkSession, name: str, path: str, stamp: str | None
) -> None:
    _validate_file_schemas(spark, name, [path])


def read_raw(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` with its declared schema, whether or not it has been merged."""
    path = table_path(input_dir, name)
    _validate_schema_cached(spark, name, path, folders.path_fingerprint(spark, path))
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def get_last_merge(spark: SparkSession, input_dir: str, name: str) -> Edition | None:
    """Return the latest edition of a maintained table published to ``input_dir/<name>``, if any."""
    if name not in MAINTAINED_TABLES:
        return None
    return next(OutputFolder(spark, f"{input_dir}/{name}").editions(), None)


class RawTable(FileLedger):
    """Tracks changes to an input table's raw files since ``last_merge`` ingested them."""

    def __init__(
        self, spark: SparkSession, input_dir: str, name: str, last_merge: Edition | None
    ):
        super().__init__(
            spark, table_path(input_dir, name), f"{name}_ledger", last_merge
        )
        self.spark = spark
        self.input_dir = input_dir
        self.name = name

    def new_rows(self) -> DataFrame:
        """Read the added and modified files, tagging each row with its source file ID."""
        if not self.exists and not self.merged:
            if not (archive := get_last_merge(self.spark, self.input_dir, self.name)):
                raise FileNotFoundError(table_path(self.input_dir, self.name))
            df = archive.scan(self.name).filter(F.isnotnull(SOURCE_FILE_ID))
            return df.select(*column_names(self.name), SOURCE_FILE_ID)
        return self._rows_of(self.new_paths)

    def unchanged_rows(self, partitions: Collection[str]) -> DataFrame:
        """Read all rows, with source file IDs, of unchanged files that overlap ``partitions``."""
        return self._rows_of(self.unchanged_paths(partitions))

    def _rows_of(self, files: Sequence[str]) -> DataFrame:
        path = table_path(self.input_dir, self.name)
        paths = list(map(folders.literal_pattern, files))
        options = {}
        if paths:
            # Setting basePath lets Spark discover partition columns from subfolder names.
            options = {} if folders.is_file(self.spark, path) else {"basePath": path}
            _validate_file_schemas(self.spark, self.name, paths, **options)
        reader = self.spark.read.schema(SCHEMAS[self.name]).options(**options)
        return reader.parquet(*paths).select(*column_names(self.name), source_file_id())


class ExternalMerge:
    """Tracks data that another job has merged into the input folder's copy of a maintained table.

    The files that job ingested may since have been removed from the inbox, so a job that maintains
    the table in a separate folder reads their rows from that copy's ``table``.
    """

    def __init__(
        self, edition: Edition, input_dir: str, name: str, table: str | None = None
    ):
        self._table = table or name
        previous = edition.previous
        self._other = get_last_merge(edition.spark, input_dir, name)
        if self._other and previous and self._other.name == previous.name:
            self._other = None
        parts = self._other.tables[self._table]["parts"] if self._other else []
        seen_folders = previous.notes["outside_parts"] if previous else []
        self.new_parts = [part for part in parts if part["folder"] not in seen_folders]
        edition.notes["outside_parts"] = [part["folder"] for part in parts]

    def new_rows(self) -> DataFrame:
        """Read the rows in ``new_parts``, which must not be empty."""
        return self._other.scan(self._table, self.new_parts)


class Inputs:
    """Reader for the tables in an input folder. Call it with a table name to read that table.

    Once a job has published a table to the output folder ``input_dir/<name>``, that is read instead
    of the raw files. This is how merged workbooks and cube revisions reach the reports. If the raw
    files have since changed, :class:`UnmergedInputError` is raised until that job is rerun.
    ``overrides`` maps table names to the editions to use instead, or to ``None`` for the raw files.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        overrides: Mapping[str, Edition | None] | None = None,
    ):
        self.spark = spark
        self.input_dir = input_dir
        self._stores = dict(overrides or {})

    def store(self, name: str) -> Edition | None:
        """Return the edition that holds the merged table, or ``None`` if there is none."""
        if name not in self._stores:
            edition = get_last_merge(self.spark, self.input_dir, name)
            if edition and (
                file := RawTable(self.spark, self.input_dir, name, edition).changed_file
            ):
                job = f"the job that publishes {self.input_dir}/{name}"
                raise UnmergedInputError(f"{file} has changed; rerun {job}")
            self._stores[name] = edition
        return self._stores[name]

    def __call__(self, name: str) -> DataFrame:
        if edition := self.store(name):
            return edition.read(name).select(*column_names(name))
        return read_raw(self.spark, self.input_dir, name)

    def version(self, name: str) -> str:
        """Return a fingerprint that changes whenever the table's data may have changed."""
        if edition := self.store(name):
            parts_json = json.dumps(edition.tables[name]["parts"], sort_keys=True)
            return f"merged, digest {sha256(parts_json.encode()).hexdigest()[:16]}"
        return fingerprint(list_files(self.spark, table_path(self.input_dir, name)))


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, preferring merged data; see :class:`Inputs`."""
    return Inputs(spark, input_dir)(name)
