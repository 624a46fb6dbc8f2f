"""Preview revisions to the stock cube and merge them into the stored cube.

The stored cube holds the current version of each cell, and ``superseded`` holds the versions it
replaced. Both tables track each version's source file, so when a raw file is rewritten or deleted,
its cells can be resolved again without reading any other raw file.
"""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.periods import parse_month_code
from fleetgauge.operators.combine import union_by_name, union_with_source
from fleetgauge.parallel import run_concurrently
from fleetgauge.plans.cubes.cells import (
    CELL_KEY,
    COUNTED_MONTHS,
    SERIES_KEY,
    filter_dated_rows,
    scan_cube,
    undated_rows,
)
from fleetgauge.plans.cubes.totals import CODES, store_totals
from fleetgauge.plans.vocabulary import ALL_USES
from fleetgauge.sources.divided import PartitionedTable
from fleetgauge.sources.editions import Edition, OutputFolder
from fleetgauge.sources.folders import drop_materialized, materialize
from fleetgauge.sources.ledger import SOURCE_FILE_ID
from fleetgauge.sources.tables import ExternalMerge, RawTable

CUBE = "stock_cube"
SUPERSEDED = "superseded"
REVISIONS = "cube_revisions"
VALUE_COLUMNS = ("omraade", "indhold", "hentet")
KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"

# One row per district and month that has at least one cell.
DISTRICT_MONTHS = PartitionedTable("district_months", "tid")

_MONTH_PARTITIONED_TABLES = {
    name: PartitionedTable(name, "tid") for name in (CUBE, SUPERSEDED)
}
_VERSION_COLUMNS = [*CELL_KEY, *VALUE_COLUMNS, SOURCE_FILE_ID]
_STORED_COLUMNS = [*_VERSION_COLUMNS, "action"]
# Bits left in a positive 64-bit integer after encoding the month index of a four-digit year.
_DISTRICT_BITS = 46


def version(prefix: str = "") -> Column:
    """Build the key that orders a cell's versions: fetch time, then count, with nulls lowest."""
    return F.struct(
        *(F.col(prefix + name).alias(name) for name in ("hentet", "indhold"))
    )


def select_best_versions(df: DataFrame) -> DataFrame:
    """Return the highest-ranked version of each cell with a valid month code."""
    key_cols = [column for column in CELL_KEY if column in df.columns]
    candidate = F.struct(version().alias("version"), "omraade")
    best_df = (
        filter_dated_rows(df).groupBy(*key_cols).agg(F.max(candidate).alias("best"))
    )
    return best_df.select(
        *key_cols, "best.omraade", "best.version.indhold", "best.version.hentet"
    )


def _place() -> Column:
    """Build a numeric sort key from month and district. Far-apart district IDs may collide."""
    year, month = parse_month_code("tid")
    district = F.zeroifnull("distrikt").bitwiseAND((1 << _DISTRICT_BITS) - 1)
    return F.shiftleft((year * 12 + month).cast("long"), _DISTRICT_BITS) + district


def _resolve_versions(versions: DataFrame) -> DataFrame:
    """Assign each version a target ``table``, and each current version an ``action``.

    Revisions have no source file and rank last in a tie. A version outranked or duplicated by one
    from the same source can never become current again, so it is dropped. One range shuffle serves
    both the window and the month-partitioned write. :func:`_place` is the leading key, since
    sorting is fast when the first key resolves most comparisons.
    """
    key_cols = ["place", "tid", *SERIES_KEY]
    source_id = F.col(SOURCE_FILE_ID)
    rank_window = Window.partitionBy(*key_cols).orderBy(
        *map(F.desc, ("hentet", "indhold", SOURCE_FILE_ID))
    )
    cell_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_current = F.row_number().over(rank_window) == 1
    is_in_raw = F.count(source_id).over(cell_window) > 0
    action = (
        F.when(source_id.isNotNull(), KEPT).when(is_in_raw, UPDATED).otherwise(INSERTED)
    )
    is_fallback = ~F.lag(source_id).over(rank_window).eqNullSafe(source_id)
    partitioned_df = versions.withColumn("place", _place()).repartitionByRange("place")
    ranked_df = partitioned_df.select(
        *_VERSION_COLUMNS,
        F.when(is_current, action).alias("action"),
        F.when(is_current, CUBE).when(is_fallback, SUPERSEDED).alias("table"),
    )
    return ranked_df.filter(F.isnotnull("table"))


def _read_months(
    edition: Edition, months_by_table: Mapping[str, Collection[str]]
) -> DataFrame:
    """Read and union the given month partitions of each table."""
    tables = {
        name: table.read(edition, months_by_table[name])
        for name, table in _MONTH_PARTITIONED_TABLES.items()
    }
    return union_with_source(tables, "table")


def _write_months(
    edition: Edition,
    resolved_df: DataFrame,
    months_by_table: Mapping[str, Collection[str]],
) -> None:
    """Overwrite the given month partitions of each table and update the totals and calendar."""
    edition.write_split(
        "cells",
        resolved_df,
        F.col("table"),
        dict.fromkeys(_MONTH_PARTITIONED_TABLES, _STORED_COLUMNS),
        ["tid"],
    )
    for name, table in _MONTH_PARTITIONED_TABLES.items():
        table.adopt(edition, months_by_table.get(name, ()))
    written_df = _MONTH_PARTITIONED_TABLES[CUBE].read(
        edition, months_by_table.get(CUBE)
    )
    replaced_months = months_by_table.get(CUBE, ())
    unsuppressed_df = written_df.filter(F.isnotnull("indhold"))
    new_totals = unsuppressed_df.groupBy(*CODES, "tid").agg(
        F.sum("indhold").alias("indhold")
    )
    district_months = written_df.select("distrikt", "tid").distinct()
    steps = [
        partial(store_totals, edition, new_totals, replaced_months),
        partial(DISTRICT_MONTHS.replace, edition, district_months, replaced_months),
    ]
    totals, _ = run_concurrently(edition.spark, steps)
    edition.notes[COUNTED_MONTHS] = sorted(
        _MONTH_PARTITIONED_TABLES[CUBE].divisions_of(totals)
    )


def _run_initial_load(edition: Edition, arrivals: DataFrame) -> None:
    _write_months(edition, _resolve_versions(arrivals), {})
    edition.write(
        "changes", edition.read(CUBE).filter(F.col("action") != KEPT).hint("rebalance")
    )


def _run_incremental_update(
    edition: Edition, arrivals: DataFrame, raw: RawTable
) -> None:
    """Resolve the cells that gain or lose a version and rewrite the partitions that change."""
    # Materialize this small batch so Spark knows its size and can avoid shuffling stored months.
    arrivals = materialize(arrivals, "arrivals")
    affected_months = (
        _MONTH_PARTITIONED_TABLES[CUBE].divisions_of(arrivals) | raw.gone_divisions
    )
    existing_df = _read_months(
        edition.previous, dict.fromkeys(_MONTH_PARTITIONED_TABLES, affected_months)
    )
    affected_df = arrivals
    if raw.gone_divisions:
        affected_df = union_by_name(
            arrivals, existing_df.join(raw.gone, SOURCE_FILE_ID, "left_semi")
        )
    before_df = materialize(
        existing_df.join(affected_df, list(CELL_KEY), "left_semi"), "cells-before"
    )
    after_df = materialize(
        _resolve_versions(union_by_name(raw.without_gone(before_df), arrivals)),
        "cells-after",
    )

    diff_df = after_df.exceptAll(before_df).union(before_df.exceptAll(after_df))
    changed_partitions = diff_df.select("table", "tid").distinct().collect()
    months_by_table = {
        name: [tid for table, tid in changed_partitions if table == name]
        for name in _MONTH_PARTITIONED_TABLES
    }
    is_rewritten = F.concat("table", "tid").isin(
        [table + tid for table, tid in changed_partitions]
    )
    unaffected_df = _read_months(edition.previous, months_by_table).join(
        before_df, list(CELL_KEY), "left_anti"
    )
    _write_months(
        edition,
        unaffected_df.unionByName(after_df.filter(is_rewritten)),
        months_by_table,
    )
    current_cells, previous_cells = (
        df.filter(F.col("table") == CUBE).drop(SOURCE_FILE_ID, "table")
        for df in (after_df, before_df)
    )
    edition.write("changes", current_cells.exceptAll(previous_cells))
    drop_materialized(arrivals, before_df, after_df)


def _get_rejected_rows(
    edition: Edition, raw: RawTable, cells: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Return rows with an invalid month code from the current raw files and all revisions seen."""
    raw_rejects, revision_rejects = (
        undated_rows(df).withColumn("reason", F.concat("reason", F.lit(f" in {table}")))
        for table, df in ((CUBE, cells), (REVISIONS, revisions))
    )
    if not edition.previous:
        return raw_rejects.union(revision_rejects)
    previous_rejects = raw.without_gone(edition.previous.scan("quarantine"))
    return (
        previous_rejects.union(raw_rejects)
        .union(revision_rejects.exceptAll(previous_rejects))
        .hint("rebalance")
    )


def merge_revisions(output: OutputFolder, input_dir: str) -> Edition:
    """Incrementally update the cube in ``output`` from ``input_dir`` and return its edition."""
    spark, edition = output.spark, output.begin()
    raw, raw_revisions = (
        RawTable(spark, input_dir, name, edition.previous) for name in (CUBE, REVISIONS)
    )
    external_merge = ExternalMerge(edition, input_dir, CUBE)
    if edition.previous and not (
        external_merge.new_parts or raw_revisions.changed_file or raw.changed_file
    ):
        return edition.previous

    cells, revisions = run_concurrently(spark, [raw.new_rows, raw_revisions.new_rows])
    candidate_revisions = revisions = revisions.withColumn(
        SOURCE_FILE_ID, F.lit(None).cast("long")
    )
    if external_merge.new_parts:
        candidate_revisions = union_by_name(
            revisions, external_merge.new_rows().filter(F.isnull(SOURCE_FILE_ID))
        )
    arrivals = union_by_name(
        filter_dated_rows(cells).select(*_VERSION_COLUMNS),
        select_best_versions(candidate_revisions),
    )
    merge_fn = (
        partial(_run_incremental_update, raw=raw)
        if edition.previous
        else _run_initial_load
    )
    steps = [
        partial(merge_fn, edition, arrivals),
        partial(
            edition.write,
            "quarantine",
            _get_rejected_rows(edition, raw, cells, revisions),
        ),
        partial(
            raw.record, edition, filter_dated_rows(cells).select(SOURCE_FILE_ID, "tid")
        ),
        partial(raw_revisions.record, edition),
    ]
    run_concurrently(spark, steps)
    return output.publish(edition)


def cube_revision_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert corrections and new months into the stored stock cube; the latest fetch wins.

    The result reflects the current raw ``stock_cube`` and all revisions ever delivered, regardless
    of batching. A run reads only new or rewritten input files, compares only the affected months,
    and rewrites only those in which a cell changes. If there is no new input, nothing is written.
    ``action`` records how revisions affected a cell. ``changes`` holds the cells modified by the
    last run, ``national_totals`` the sums over all districts, ``district_months`` the months
    available per district, and ``quarantine`` the rejected rows from both input tables.
    """
    output = OutputFolder.for_job(spark, "cube_revision_merge", output_dir)
    return merge_revisions(output, input_dir).read(CUBE).drop("omraade")


def revision_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Show which national monthly stock totals the pending revisions would change."""
    stored_df = filter_dated_rows(
        scan_cube(spark, input_dir, "stock_cube", brug=ALL_USES)
    )
    revised_df = select_best_versions(
        scan_cube(spark, input_dir, "cube_revisions", brug=ALL_USES)
    )
    group_keys = ["biltype", "driv", "tid"]
    rename_map = {"hentet": "old_hentet", "indhold": "old_indhold"}
    # One aggregation both deduplicates the stored rows and pairs each cell with its revision.
    paired_df = (
        union_by_name(stored_df.withColumnsRenamed(rename_map), revised_df)
        .groupBy("distrikt", *group_keys)
        .agg(
            *(
                F.max(column).alias(column)
                for column in (*rename_map, *rename_map.values())
            )
        )
    )
    old_count = F.zeroifnull("old_indhold")
    new_count = F.when(version() > version("old_"), F.zeroifnull("indhold")).otherwise(
        old_count
    )
    return (
        paired_df.groupBy(*group_keys)
        .agg(
            F.count_if(new_count != old_count).alias("cells_changed"),
            F.sum(old_count).alias("old_vehicles"),
            F.sum(new_count).alias("new_vehicles"),
        )
        .filter(F.col("cells_changed") > 0)
        .withColumn("difference", F.col("new_vehicles") - F.col("old_vehicles"))
    )
