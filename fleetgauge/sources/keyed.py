"""A merge-on-read table that supports upserts without a full rewrite."""

from collections.abc import Collection, Sequence
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.pick import dedupe_first
from fleetgauge.sources.divided import PartitionedTable
from fleetgauge.sources.editions import Edition

_CHANGED_IN = "changed_in"


@dataclass(frozen=True)
class KeyedTable(PartitionedTable):
    """A table with one row per key, stored as a change log. Compaction drops superseded rows.

    Keys must be non-null and must determine a row's partition.
    """

    _: KW_ONLY
    keys: Sequence[str]

    def upsert(self, edition: Edition, changes_df: DataFrame) -> None:
        """Upsert ``changes_df`` (one row per key), taking effect when ``edition`` is published."""
        self.append(
            edition,
            changes_df.withColumn(_CHANGED_IN, F.lit(edition.number).cast("long")),
        )

    def read(
        self, edition: Edition, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the latest row per key. The oldest part, which holds most rows, needs no shuffle."""
        parts = self.parts(edition, partitions)
        df = edition.scan(self.name, parts[-1:])
        if len(parts) > 1:
            changes_df = edition.scan(self.name, parts[:-1])
            unchanged_df = df.join(changes_df, list(self.keys), "left_anti")
            df = self._compacted(changes_df).unionByName(unchanged_df)
        return df.drop(_CHANGED_IN)

    def _compacted(self, df: DataFrame) -> DataFrame:
        return dedupe_first(df, self.keys, [F.desc(_CHANGED_IN)])
