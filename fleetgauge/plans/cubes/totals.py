"""Pre-aggregated national totals, persisted so that national reports avoid scanning the cubes.

The totals form a cube with no district dimension: one row per vehicle type, usage, fuel and month.
Their size does not grow with the input, and each run aggregates only the months that changed.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.periods import format_period
from fleetgauge.parallel import run_concurrently
from fleetgauge.plans.cubes.cells import (
    filter_dated_rows,
    aggregate_counts,
    undated_rows,
)
from fleetgauge.sources.editions import Edition, OutputFolder
from fleetgauge.sources.ledger import SOURCE_FILE_ID, fingerprint
from fleetgauge.sources.tables import Inputs, RawTable

REGISTRATIONS = "registration_cube"
REGISTRATION_TOTALS = "registration_totals"
TOTALS = "national_totals"
CODES = ("biltype", "brug", "driv")

# Maps each cube to the store that holds its totals and rejected rows.
_STORE_NAMES = {"stock_cube": "stock_cube", REGISTRATIONS: REGISTRATION_TOTALS}


def store_totals(
    edition: Edition, totals: DataFrame, months: Collection[str]
) -> DataFrame:
    """Write ``totals``, replacing the previous edition's rows for ``months``."""
    totals = totals.select(*CODES, "tid", "indhold")
    if edition.previous:
        previous_totals = edition.previous.read(TOTALS)
        totals = totals.unionByName(
            previous_totals.filter(~F.col("tid").isin(sorted(months)))
        )
    return edition.write(TOTALS, totals.hint("rebalance"))


def _aggregate_changed_months(edition: Edition, raw: RawTable, rows: DataFrame) -> None:
    """Recompute changed months in full, as unchanged files may duplicate new or deleted cells."""
    ledger = raw.record(edition, filter_dated_rows(rows).select(SOURCE_FILE_ID, "tid"))
    edition.notes["files"], months = fingerprint(ledger), set()
    if edition.previous:
        months = raw.new_divisions(ledger) | raw.gone_divisions
        rows = rows.union(
            raw.unchanged_rows(months).filter(F.col("tid").isin(sorted(months)))
        )
    totals = aggregate_counts(rows, CODES).withColumnRenamed("vehicles", "indhold")
    store_totals(edition, totals.withColumn("tid", format_period("period")), months)


def merge_registrations(output: OutputFolder, input_dir: str) -> Edition:
    """Incrementally update the new-registration totals in ``output`` and return their edition.

    The cube itself is not stored. A run reads new and rewritten files, plus unchanged files that
    share a month with an added or removed file. If there is no new input, nothing is written.
    """
    edition = output.begin()
    raw = RawTable(output.spark, input_dir, REGISTRATIONS, edition.previous)
    if edition.previous and not raw.changed_file:
        return edition.previous
    new_rows = raw.new_rows()
    rejects = undated_rows(new_rows)
    if edition.previous:
        previous_rejects = raw.without_gone(edition.previous.scan("quarantine"))
        rejects = rejects.union(previous_rejects).hint("rebalance")
    steps = [
        partial(_aggregate_changed_months, edition, raw, new_rows),
        partial(edition.write, "quarantine", rejects),
    ]
    run_concurrently(output.spark, steps)
    return output.publish(edition)


def read_national_cube(inputs: Inputs, cube_name: str) -> DataFrame:
    """Read a cube's pre-aggregated national totals, falling back to the full cube."""
    store = inputs.store(_STORE_NAMES[cube_name])
    return store.read(TOTALS) if store else inputs(cube_name)


def read_stored_rejects(inputs: Inputs, cube_name: str) -> DataFrame | None:
    """Read the rows quarantined when a cube's totals were stored, or None if there is no store."""
    store = inputs.store(_STORE_NAMES[cube_name])
    return store.read("quarantine") if store else None


def get_registration_totals_version(inputs: Inputs) -> str:
    """Return the version of the files the totals were computed from, ignoring later arrivals."""
    store = inputs.store(REGISTRATION_TOTALS)
    return store.notes["files"] if store else inputs.version(REGISTRATIONS)
