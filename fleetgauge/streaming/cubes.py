"""Incrementally update cube metrics from streams of extracts and revisions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.periods import parse_period
from fleetgauge.operators.combine import union_by_name
from fleetgauge.operators.pick import latest
from fleetgauge.operators.yearfold import (
    REPORTED,
    YEAR,
    sum_packed,
    unpack_years,
    drop_months,
)
from fleetgauge.plans.cubes.cells import (
    CELL_KEY,
    SERIES_KEY,
    filter_unsuppressed_rows,
    filter_dated_rows,
    pivot_cells_by_year,
    undated_rows,
)
from fleetgauge.plans.cubes.revisions import version
from fleetgauge.plans.registrations.mix import compute_fuel_mix
from fleetgauge.sources.divided import PartitionedTable, hash_partition_expr
from fleetgauge.sources.editions import Edition, OutputFolder
from fleetgauge.sources.keyed import KeyedTable
from fleetgauge.streaming.drops import publish_batches

# Rows with an invalid month code share one partition.
_MONTH_PARTITION_EXPR = r"if(tid RLIKE r'^[0-9]{4}M(0[1-9]|1[0-2])\z', tid, 'undated')"

_MONTHS_SEEN = KeyedTable("months_seen_changes", YEAR, keys=(*SERIES_KEY, YEAR))
_LATEST_STOCK = KeyedTable("latest_stock_changes", keys=SERIES_KEY)
_VERSIONS = PartitionedTable("versions", _MONTH_PARTITION_EXPR)
_REJECTED = PartitionedTable("quarantine")
_REVISED_CELLS = KeyedTable("revised_cell_changes", keys=CELL_KEY)
_TRIGGERS = PartitionedTable("triggers", hash_partition_expr(["distrikt"]))


def _store_new_cells(batch_df: DataFrame, edition: Edition) -> DataFrame:
    """Return the cells not seen in earlier batches, pivoted by year, and mark them as seen.

    Deduplication stores one 12-bit mask per series and year, whereas ``dropDuplicates`` would keep
    twelve entries in the state store. Only the year partitions present in the batch are read.
    """
    keys = list(_MONTHS_SEEN.keys)
    cells = edition.write("arrived", pivot_cells_by_year(batch_df))
    seen_mask = F.lit(0)
    if edition.previous:
        seen_months = _MONTHS_SEEN.read(
            edition.previous, _MONTHS_SEEN.divisions_of(cells)
        )
        cells = cells.join(seen_months, keys, "left")
        seen_mask = F.zeroifnull("seen")
    new_cells = drop_months(cells, seen_mask).withColumn(
        "seen", seen_mask.bitwiseOR(F.col(REPORTED))
    )
    _MONTHS_SEEN.upsert(edition, new_cells.select(*keys, "seen"))
    return new_cells


def start_registration_mix(
    registrations: DataFrame,
    codebook: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Republish the national fuel shares of new registrations after every batch.

    Each batch adds its new cells to the previous edition's national monthly totals.
    """
    group_keys = ["biltype", "brug", "driv"]

    def write_batch(batch_df: DataFrame, edition: Edition) -> None:
        counts = _store_new_cells(batch_df, edition)
        if edition.previous:
            counts = union_by_name(counts, edition.previous.read("national_totals"))
        totals = edition.write("national_totals", sum_packed(counts, group_keys))
        monthly = unpack_years(totals, "vehicles")
        mix = compute_fuel_mix(
            monthly, codebook, ["biltype", "brug"], latest(monthly, "period")
        )
        edition.write("registration_mix", mix.drop("label"))

    return publish_batches(registrations, output_dir, "append", write_batch, interval)


def read_registration_mix(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the national fuel shares as of the latest batch."""
    return OutputFolder(spark, output_dir).read("registration_mix")


def start_latest_stock(
    stock: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each series' latest stock and its month-over-month change.

    The state is two months per series: the latest odd month and the latest even month. One is the
    latest overall, and the other is the preceding month if that has arrived. Both are max
    aggregates, so duplicates and out-of-order data do not affect them.
    """

    def latest_month_agg(parity: int) -> Column:
        period = F.when(F.month("period") % 2 == parity, F.col("period"))
        return F.struct(
            F.max(period).alias("period"), F.max_by("indhold", period).alias("count")
        )

    counts = filter_unsuppressed_rows(stock).withColumn("period", parse_period("tid"))
    months = counts.groupBy(*SERIES_KEY).agg(
        latest_month_agg(0).alias("even"), latest_month_agg(1).alias("odd")
    )
    current = F.greatest("even", "odd")
    previous = F.least("even", "odd")
    is_adjacent = F.add_months(previous["period"], 1) == current["period"]
    updates = months.select(
        *SERIES_KEY,
        current["period"].alias("period"),
        current["count"].alias("vehicles"),
        F.when(is_adjacent, current["count"] - previous["count"]).alias("net_change"),
    )

    def write_batch(batch_df: DataFrame, edition: Edition) -> None:
        _LATEST_STOCK.upsert(edition, batch_df)

    return publish_batches(updates, output_dir, "update", write_batch, interval)


def read_latest_stock(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest stock row for each series seen so far."""
    return _LATEST_STOCK.read(OutputFolder(spark, output_dir).current())


def read_previous_versions(previous: Edition, incoming: DataFrame) -> DataFrame:
    """Look up stored versions of the ``incoming`` cells, reading only their month partitions."""
    return _VERSIONS.lookup(previous, incoming, CELL_KEY)


def start_revision_upsert(
    revisions: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each revised cell's highest-precedence version and its distinct version count.

    Every distinct row is appended to the ``versions`` table, so the executors hold no state. Rows
    with an invalid month code are also appended to ``quarantine``.
    """

    def write_batch(batch_df: DataFrame, edition: Edition) -> None:
        incoming = edition.write("arrived", batch_df.distinct())
        existing = incoming.limit(0)
        if edition.previous:
            existing = edition.write(
                "known", read_previous_versions(edition.previous, incoming)
            )
        new_versions = edition.write("new", incoming.subtract(existing))
        _VERSIONS.append(edition, new_versions)
        _REJECTED.append(edition, undated_rows(new_versions))
        cells = (
            filter_dated_rows(existing.union(new_versions))
            .select(*CELL_KEY, version().alias("version"))
            .groupBy(*CELL_KEY)
            .agg(
                F.max("version").alias("best"),
                F.count_distinct("version").alias("versions"),
            )
            .select(*CELL_KEY, "best.indhold", "best.hentet", "versions")
        )
        _REVISED_CELLS.upsert(edition, cells)

    return publish_batches(revisions, output_dir, "append", write_batch, interval)


def read_revised_cells(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row for each cell revised so far."""
    return _REVISED_CELLS.read(OutputFolder(spark, output_dir).current())


def compute_triggers(arrivals: DataFrame) -> DataFrame:
    """Return each district's months that arrived before any later month, by ``triggered_at``."""
    months = arrivals.groupBy("distrikt", "tid").agg(
        F.min("triggered_at").alias("triggered_at")
    )
    # Break arrival-time ties by latest month first, so only that month can raise a trigger.
    arrival_window = Window.partitionBy("distrikt").orderBy(
        "triggered_at", F.desc("tid")
    )
    previous_max = F.max("tid").over(
        arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_newer = F.coalesce(F.col("tid") > F.col("previous_tid"), F.lit(True))
    return months.withColumn("previous_tid", previous_max).filter(is_newer)


def start_refresh_triggers(
    stock: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append a trigger whenever a district's stock advances to a newer month.

    If one fetch spans several batches, or batches are not in ``hentet`` order, a later batch can
    invalidate an earlier trigger. :func:`read_refresh_triggers` filters those out, so its result
    does not depend on batching.
    """

    def write_batch(batch_df: DataFrame, edition: Edition) -> None:
        incoming = edition.write("arrived", compute_triggers(batch_df))
        existing = incoming.limit(0)
        if edition.previous:
            existing = _TRIGGERS.lookup(edition.previous, incoming, ["distrikt"])
        new_triggers = compute_triggers(incoming.union(existing)).join(
            existing, batch_df.columns, "left_anti"
        )
        _TRIGGERS.append(edition, new_triggers)

    arrivals = filter_dated_rows(stock).select(
        "distrikt", "tid", F.col("hentet").alias("triggered_at")
    )
    return publish_batches(arrivals, output_dir, "append", write_batch, interval)


def read_refresh_triggers(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return all triggers raised so far, excluding those invalidated by later batches."""
    return compute_triggers(OutputFolder(spark, output_dir).read("triggers"))
