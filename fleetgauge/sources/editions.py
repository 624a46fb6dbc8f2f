"""Versioned output folders that publish a set of tables atomically.

Every run writes its tables to a new subfolder, an edition, and commits by writing a manifest::

    car_report/edition-00000007-3fa9c1d2/registration_mix/part-....parquet
    car_report/edition-00000007-3fa9c1d2/_manifest.json

Readers use the highest-numbered edition that has a manifest. A rerun therefore replaces the entire
output, and a failed run leaves the previous edition readable. Nothing is overwritten or deleted,
and no folder is renamed, so these guarantees also hold on object stores.

A table need not be rewritten for every edition: its manifest entry can reference ``parts`` stored
in earlier editions. See :mod:`fleetgauge.sources.divided`.
"""

import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession

from fleetgauge.functions.columns import ColumnOrName
from fleetgauge.parallel import run_concurrently
from fleetgauge.sources import folders
from fleetgauge.sources.delimited import Dialect, scan_delimited, write_delimited

MANIFEST = "_manifest.json"
# Marks an edition that is about to be published.
_PUBLISH_MARKER = "_publishing"
_NOTES = "_notes"
_EDITION_NAME_PATTERN = re.compile(r"edition-([0-9]+)-[0-9a-f]+")


class NoPublishedEditionError(LookupError):
    """An output folder has no published edition yet."""


class ConcurrentPublishError(RuntimeError):
    """Another run has published to the same output folder since this run started."""


@dataclass
class Edition:
    """The output of one run. ``tables`` holds manifest entries and ``notes`` holds job metadata.

    While an edition is being written, ``previous`` is the edition it is based on, if any.
    """

    spark: SparkSession
    path: str
    number: int
    tables: dict[str, dict] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    previous: "Edition | None" = None

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def table_path(self, name: str) -> str:
        """Return the path of the data that this edition writes for a table."""
        return f"{self.path}/{self.tables.get(name, {}).get('folder', name)}"

    def read(self, name: str) -> DataFrame:
        """Read a table. For Parquet, drop the internal columns prefixed with an underscore."""
        path = self.table_path(name)
        entry = self.tables[name]
        if "dialect" in entry:
            return scan_delimited(
                self.spark, path, entry["schema"], Dialect(**entry["dialect"])
            )
        internal_columns = [
            column for column in entry["columns"] if column.startswith("_")
        ]
        return (
            self.scan(name).drop(*internal_columns)
            if internal_columns
            else self.scan(name)
        )

    def scan(self, name: str, parts: Sequence[dict] | None = None) -> DataFrame:
        """Read a Parquet table, or only the given parts, including internal columns."""
        entry = self.tables[name]
        root = self.path.rpartition("/")[0]
        parts = entry.get("parts") if parts is None else parts

        def read_parquet(*paths: str, **options: str) -> DataFrame:
            reader = self.spark.read.schema(entry["schema"]).options(**options)
            return reader.parquet(*paths).select(*entry["columns"])

        if parts is None:
            return read_parquet(self.table_path(name))
        column, part_paths = entry["division_column"], {}
        for part in parts:
            base = f"{root}/{part['folder']}"
            part_paths[base] = [
                f"{base}/{column}={partition}" for partition in part["divisions"]
            ]
        if not part_paths or column not in entry["columns"]:
            return read_parquet(
                *(path for paths in part_paths.values() for path in paths)
            )
        # Spark's partition discovery supports only one base path per read.
        return reduce(
            DataFrame.union,
            (read_parquet(*part_paths[base], basePath=base) for base in part_paths),
        )

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back, which truncates the lineage of ``df``."""
        df.write.partitionBy(*partition_by).parquet(self.table_path(name))
        self.record(name, df)
        return self.scan(name)

    def write_text(
        self,
        name: str,
        df: DataFrame,
        dialect: Dialect,
        order_by: Sequence[ColumnOrName] = (),
    ) -> DataFrame:
        """Write a table as delimited text and read it back."""
        write_delimited(df, self.table_path(name), dialect, order_by)
        self.record(name, df, dialect=asdict(dialect))
        return self.read(name)

    def write_all(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, Sequence[str]] | None = None,
    ) -> dict[str, DataFrame]:
        """Write several Parquet tables concurrently and read them back."""
        partitioning = partition_by or {}
        writes = [
            partial(self.write, n, df, partitioning.get(n, ()))
            for n, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, writes), strict=True))

    def write_split(
        self,
        folder: str,
        df: DataFrame,
        table: Column,
        columns: Mapping[str, Sequence[str]],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Route the rows of ``df`` to several tables in a single pass.

        ``table`` gives each row's target table, and ``columns`` maps each table to its columns.
        """
        writer = df.withColumn("table", table).write.partitionBy("table", *partition_by)
        writer.parquet(f"{self.path}/{folder}")
        for name, table_columns in columns.items():
            subfolder = f"{folder}/table={name}"
            folders.create_folder(self.spark, f"{self.path}/{subfolder}")
            self.record(name, df.select(*table_columns), folder=subfolder)

    def record(self, name: str, df: DataFrame, **metadata) -> None:
        """Register a table in the manifest with the schema of ``df``."""
        schema = ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes)
        self.tables[name] = {"schema": schema, "columns": df.columns, **metadata}


@dataclass(frozen=True)
class OutputFolder:
    """A folder that holds the editions of one job."""

    spark: SparkSession
    path: str

    @classmethod
    def for_job(
        cls, spark: SparkSession, job_name: str, output_dir: str | None
    ) -> "OutputFolder":
        """Use ``output_dir``, defaulting to a new path named after the job in the shared folder."""
        return cls(spark, output_dir or folders.new_working_path(spark, job_name))

    def draft(self, number: int, previous: Edition | None) -> Edition:
        """Return an empty edition with the given number, without writing anything to storage."""
        path = f"{self.path}/edition-{number:08d}-{uuid.uuid4().hex[:8]}"
        return Edition(self.spark, path, number, previous=previous)

    def begin(self) -> Edition:
        """Start an empty edition based on the current one."""
        previous = next(self.editions(), None)
        return self.draft(
            max((number for number, _ in self._begun()), default=-1) + 1, previous
        )

    def seal(self, edition: Edition) -> Edition:
        """Publish without conflict checks. Safe for a stream, as Spark allows one active run."""
        manifest = json.dumps(
            edition.tables | {_NOTES: edition.notes}, indent=2, sort_keys=True
        )
        folders.write_text_atomic(self.spark, f"{edition.path}/{MANIFEST}", manifest)
        edition.previous = None
        return edition

    def publish(self, edition: Edition) -> Edition:
        """Make an edition current, or raise :class:`ConcurrentPublishError` on a conflict.

        No lock is needed. A run writes its marker before checking for a newer edition, and checks
        higher editions for markers after publishing. If two runs race, at least one detects it.
        """
        conflict = ConcurrentPublishError(
            f"another run has published in {self.path}; run this one again"
        )
        folders.create_folder(self.spark, f"{edition.path}/{_PUBLISH_MARKER}")
        current = next(self.editions(), None)
        base = edition.previous
        if (current and current.name) != (base and base.name):
            raise conflict
        self.seal(edition)
        newer = [
            entry[1]
            for entry in self._begun()
            if entry > (edition.number, edition.name)
        ]
        if any(
            folders.exists(self.spark, f"{self.path}/{name}/{_PUBLISH_MARKER}")
            for name in newer
        ):
            raise conflict
        return edition

    @contextmanager
    def new_edition(self) -> Iterator[Edition]:
        """Yield a new edition and publish it if the block exits without an error."""
        edition = self.begin()
        yield edition
        self.publish(edition)

    def write_bundle(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, Sequence[str]] | None = None,
    ) -> dict[str, DataFrame]:
        """Publish the given tables as one edition and read them back."""
        with self.new_edition() as edition:
            return edition.write_all(tables, partition_by)

    def editions(self, before: int | None = None) -> Iterator[Edition]:
        """Yield one published edition per number, newest first, optionally below ``before``."""
        for number, name in sorted(self._begun(), reverse=True):
            manifest_path = f"{self.path}/{name}/{MANIFEST}"
            if (before is None or number < before) and folders.exists(
                self.spark, manifest_path
            ):
                tables = json.loads(folders.read_text(self.spark, manifest_path))
                notes = tables.pop(_NOTES, {})
                yield Edition(self.spark, f"{self.path}/{name}", number, tables, notes)
                before = number

    def has_edition(self) -> bool:
        return any(self.editions())

    def current(self) -> Edition:
        """Return the latest published edition, or raise :class:`NoPublishedEditionError`."""
        for edition in self.editions():
            return edition
        raise NoPublishedEditionError(self.path)

    def read(self, name: str) -> DataFrame:
        """Read a table from the current edition."""
        return self.current().read(name)

    def _begun(self) -> list[tuple[int, str]]:
        matches = map(
            _EDITION_NAME_PATTERN.fullmatch, folders.list_names(self.spark, self.path)
        )
        return [(int(match[1]), match[0]) for match in matches if match]


def publish(
    spark: SparkSession,
    output_dir: str | None,
    name: str,
    table: DataFrame,
    **side_tables: DataFrame,
) -> DataFrame:
    """Publish a job's table, along with side tables such as rejected rows, and read it back."""
    return OutputFolder.for_job(spark, name, output_dir).write_bundle(
        {name: table, **side_tables}
    )[name]
