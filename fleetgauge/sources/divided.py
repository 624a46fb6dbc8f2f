"""Partitioned tables shared across editions, so that a run writes only what it changes."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.sources import folders
from fleetgauge.sources.editions import Edition


def hash_partition_expr(columns: Sequence[str], num_partitions: int = 16) -> str:
    """Return a SQL expression that hash-partitions a table by the given columns."""
    return f"pmod(xxhash64({', '.join(columns)}), {num_partitions})"


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by the SQL expression ``division``, with one folder per value.

    Partition values must be alphanumeric and of bounded cardinality, such as month codes or
    :func:`hash_partition_expr` buckets. An edition either overwrites partitions or appends rows.
    Its output is one *part* of the table, and its manifest references the parts from earlier
    editions that are still active. Rows are sorted by ``sort_by`` within each partition.
    """

    name: str
    division: str = "0"
    sort_by: Sequence[str] = ()
    max_parts: int = 8

    def division_of_row(self) -> Column:
        return F.expr(self.division).cast("string")

    def divisions_of(self, df: DataFrame) -> set[str]:
        return {
            value for (value,) in df.select(self.division_of_row()).distinct().collect()
        }

    def parts(
        self, edition: Edition, partitions: Collection[str] | None = None
    ) -> list[dict]:
        """Return the table's parts, newest first, optionally pruned to ``partitions``."""
        parts = edition.tables[self.name]["parts"]
        return (
            parts
            if partitions is None
            else _filter_partitions(parts, partitions, keep=True)
        )

    def read(
        self, edition: Edition, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, or only the given partitions. No other folder is listed or opened."""
        return edition.scan(self.name, self.parts(edition, partitions))

    def lookup(
        self, edition: Edition, keys_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Return rows matching ``keys_df`` on ``join_keys``, which must determine the partition."""
        df = self.read(edition, self.divisions_of(keys_df))
        return df.join(keys_df, list(join_keys), "left_semi").select(*df.columns)

    def replace(
        self,
        edition: Edition,
        df: DataFrame,
        partitions: Collection[str],
        keep: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``df``, plus any existing rows that ``keep`` retains."""
        if keep and edition.previous:
            df = df.unionByName(keep(self.read(edition.previous, partitions)))
        edition.record(self.name, df)
        self._write(edition, self.name, df)
        self.adopt(edition, partitions)

    def adopt(self, edition: Edition, replaced: Collection[str] = ()) -> None:
        """Register the part ``edition`` wrote and carry over the partitions not in ``replaced``."""
        entry = edition.tables[self.name]
        entry |= {
            "division": self.division,
            "division_column": self._column(entry["columns"]),
        }
        parts = _filter_partitions(
            [self._part(edition, entry.get("folder", self.name), 1)], (), keep=False
        )
        if edition.previous:
            if edition.previous.tables[self.name]["division"] != self.division:
                raise ValueError(f"{self.name} was stored with other divisions")
            parts += _filter_partitions(
                self.parts(edition.previous), replaced, keep=False
            )
        entry["parts"] = parts

    def append(self, edition: Edition, df: DataFrame) -> None:
        edition.record(self.name, df)
        self._write(edition, self.name, df)
        self.extend(edition)

    def extend(self, edition: Edition) -> None:
        """Append the part ``edition`` wrote, compacting as needed to limit the number of files.

        Above ``max_parts``, the most recent earlier parts are compacted into one. An older part is
        included only once they total at least as many batches, which limits write amplification.
        """
        self.adopt(edition)
        if len(parts := self.parts(edition)) <= self.max_parts:
            return
        end = 3
        batch_count = parts[1]["batches"] + parts[2]["batches"]
        while end < len(parts) and parts[end]["batches"] <= batch_count:
            end, batch_count = end + 1, batch_count + parts[end]["batches"]
        folder = f"{self.name}.compacted"
        self._write(
            edition, folder, self._compacted(edition.scan(self.name, parts[1:end]))
        )
        parts[1:end] = [self._part(edition, folder, batch_count)]

    def _compacted(self, df: DataFrame) -> DataFrame:
        return df

    def _column(self, columns: Sequence[str]) -> str:
        return self.division if self.division in columns else "division"

    def _write(self, edition: Edition, folder: str, df: DataFrame) -> None:
        column = self._column(df.columns)
        # Rebalance so that a small partition gets one file and a large one is split across tasks.
        rebalanced_df = df.withColumn(column, self.division_of_row()).hint(
            "rebalance", column
        )
        sorted_df = rebalanced_df.sortWithinPartitions(column, *self.sort_by)
        sorted_df.write.partitionBy(column).parquet(f"{edition.path}/{folder}")

    def _part(self, edition: Edition, folder: str, batches: int) -> dict:
        names = folders.list_names(edition.spark, f"{edition.path}/{folder}")
        partitions = [name.partition("=")[2] for name in names if "=" in name]
        return {
            "folder": f"{edition.name}/{folder}",
            "divisions": partitions,
            "batches": batches,
        }


def _filter_partitions(
    parts: Sequence[dict], partitions: Collection[str], keep: bool
) -> list[dict]:
    """Keep or exclude ``partitions`` in each part, dropping any part that ends up empty."""
    filtered = (
        [p for p in part["divisions"] if (p in partitions) == keep] for part in parts
    )
    return [
        part | {"divisions": values}
        for part, values in zip(parts, filtered, strict=True)
        if values
    ]
