"""Incrementally refresh the published reports to keep them in sync with their sources.

Each report edition records the source versions it was built from. A report is stale when these
differ from the current versions, so late-arriving rows and corrections trigger a rebuild just as a
new month does, regardless of whether earlier runs were repeated, skipped or interrupted. A rebuild
reuses the previous edition's aggregates for unchanged sources.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.periods import format_period
from fleetgauge.operators.combine import union_by_name
from fleetgauge.parallel import run_concurrently
from fleetgauge.plans.chargers.totals import (
    OUTLET_TOTALS,
    OUTLETS,
    merge_outlet_totals,
    get_outlet_totals_version,
)
from fleetgauge.plans.chargers.workbooks import merge_exports
from fleetgauge.plans.cubes import totals
from fleetgauge.plans.cubes.revisions import CUBE, merge_revisions
from fleetgauge.plans.deliveries import catalog
from fleetgauge.plans.deliveries.store import merge_inbox
from fleetgauge.plans.refresh.log import RUN_TIME_COLUMN
from fleetgauge.plans.refresh.rebuild import DEFAULT_RUN_TIME
from fleetgauge.plans.reports.chargers import charger_figures
from fleetgauge.plans.reports.heavy import (
    TRUCK_FIGURE_SCHEMA,
    bus_figures,
    truck_figures,
)
from fleetgauge.plans.reports.layout import FigureBuilder, union_figures
from fleetgauge.plans.reports.summaries import PROJECTIONS, SOURCES
from fleetgauge.plans.reports.vehicles import car_figures, van_figures
from fleetgauge.sources.delimited import SEMICOLON
from fleetgauge.sources.editions import Edition, OutputFolder
from fleetgauge.sources.tables import Inputs, get_last_merge

PUBLICATIONS = "publications"


@dataclass(frozen=True)
class ReportSpec:
    """A report's figure builder and its ``sources`` (input tables and delivery folders).

    The latest month comes from the maximum of the SQL expression ``day`` over table ``dated_by``.
    """

    build: FigureBuilder
    sources: Sequence[str]
    dated_by: str
    day: str = "period"


_FLEET_SOURCES = (CUBE, totals.REGISTRATIONS, "codebook", PROJECTIONS)
_STOCK_DATE_EXPR = f"if(file_kind = '{catalog.STOCK}', as_of, null)"
REPORTS = {
    "car_report": ReportSpec(
        car_figures, (*_FLEET_SOURCES, catalog.IMPORT_FOLDER), "monthly_stock"
    ),
    "van_report": ReportSpec(
        van_figures, (*_FLEET_SOURCES, catalog.TRUCK_FOLDER), "monthly_stock"
    ),
    "truck_report": ReportSpec(
        truck_figures,
        (PROJECTIONS, catalog.TRUCK_FOLDER),
        "national_counts",
        _STOCK_DATE_EXPR,
    ),
    "bus_report": ReportSpec(
        bus_figures, (catalog.BUS_FOLDER,), "national_stock", "as_of"
    ),
    "charger_report": ReportSpec(charger_figures, (CUBE, OUTLETS), "monthly_outlets"),
}
VEHICLE_REPORTS = ("car_report", "van_report", "truck_report", "bus_report")


def _get_folder_version(tables: Inputs, folder: str) -> str:
    """Return a delivery folder's version. In a merged store, only its own cells affect it."""
    if not (merged_store := tables.store(catalog.CELLS)):
        return tables.version(catalog.CELLS)
    files_df = merged_store.read(catalog.FILES).filter(F.col("folder") == folder)
    file_count, cell_count, digest = files_df.agg(
        F.count("*"), F.sum("cells"), F.bit_xor("digest")
    ).first()
    return f"{file_count} workbooks, {cell_count} cells, digest {digest}"


def get_source_versions(
    tables: Inputs, reports: Iterable[str]
) -> dict[str, dict[str, str]]:
    """Return the current source versions for each report."""
    sources = sorted({source for name in reports for source in REPORTS[name].sources})

    def get_version(source: str) -> str:
        if source == totals.REGISTRATIONS:
            return totals.get_registration_totals_version(tables)
        if source == OUTLETS:
            return get_outlet_totals_version(tables)
        is_folder = source in catalog.REGISTER_FOLDERS
        return (
            _get_folder_version(tables, source) if is_folder else tables.version(source)
        )

    results = run_concurrently(
        tables.spark, [partial(get_version, source) for source in sources]
    )
    versions = dict(zip(sources, results, strict=True))
    return {
        name: {source: versions[source] for source in REPORTS[name].sources}
        for name in reports
    }


def merge_sources(
    spark: SparkSession, input_dir: str, root: str, chargers: bool
) -> Inputs:
    """Update the merged tables under ``root`` and return an ``Inputs`` backed by them."""
    merge_fns = {
        CUBE: merge_revisions,
        totals.REGISTRATION_TOTALS: totals.merge_registrations,
        catalog.CELLS: merge_inbox,
    }
    if chargers and get_last_merge(spark, input_dir, OUTLETS):
        merge_fns[OUTLETS] = merge_exports
    elif chargers:
        merge_fns[OUTLET_TOTALS] = merge_outlet_totals
    tasks = (
        partial(fn, OutputFolder(spark, f"{root}/{name}"), input_dir)
        for name, fn in merge_fns.items()
    )
    return Inputs(
        spark,
        input_dir,
        dict(zip(merge_fns, run_concurrently(spark, tasks), strict=True)),
    )


class ReportRun:
    """Manages one run's writes to the reports under ``root``; ``current`` holds their editions.

    Create it before reading the sources. If a later run publishes from newer sources in the
    meantime, this run then fails instead of overwriting it (optimistic concurrency control).
    """

    def __init__(self, spark: SparkSession, root: str, reports: Iterable[str]):
        self._outputs = {
            name: OutputFolder(spark, f"{root}/{name}") for name in reports
        }
        self._drafts = {name: output.begin() for name, output in self._outputs.items()}
        self.current = {
            name: draft.previous
            for name, draft in self._drafts.items()
            if draft.previous
        }

    def is_built_from(self, name: str, source_versions: Mapping[str, str]) -> bool:
        return (
            name in self.current
            and self.current[name].notes.get(SOURCES) == source_versions
        )

    def republish(
        self, tables: Inputs, report_versions: Mapping[str, Mapping[str, str]]
    ) -> None:
        """Rebuild and publish reports whose source versions changed. No report blocks another."""

        def rebuild(name: str) -> None:
            edition = self._drafts[name]
            edition.notes[SOURCES] = report_versions[name]
            edition.notes["figures"] = list(REPORTS[name].build(edition, tables))
            self.current[name] = self._outputs[name].publish(edition)

        stale_reports = [
            name
            for name, versions in report_versions.items()
            if not self.is_built_from(name, versions)
        ]
        run_concurrently(
            tables.spark, [partial(rebuild, name) for name in stale_reports]
        )


def union_published_figures(editions: Mapping[str, Edition]) -> DataFrame:
    """Union all figures from the vehicle report editions into one long-format DataFrame."""

    def read_figures(report: str, edition: Edition) -> DataFrame:
        figures = {name: edition.read(name) for name in edition.notes["figures"]}
        renamed_figures = {
            name: df.withColumnRenamed("brug", "segment")
            for name, df in figures.items()
        }
        return union_figures(renamed_figures, TRUCK_FIGURE_SCHEMA).select(
            F.lit(report).alias("report"), "*"
        )

    return union_by_name(
        *(read_figures(report, editions[report]) for report in VEHICLE_REPORTS)
    )


def log_editions(
    log_folder: OutputFolder, editions: Mapping[str, Edition], run_time: datetime
) -> None:
    """Log any published editions not yet logged, including those from an interrupted run."""
    draft = log_folder.begin()
    existing_entries = [draft.previous.read(PUBLICATIONS)] if draft.previous else []
    logged_editions = draft.previous.notes["logged"] if draft.previous else {}
    new_entries = [
        edition.read(REPORTS[name].dated_by).agg(
            F.lit(name).alias("rapport"),
            format_period(F.max(F.expr(REPORTS[name].day))).alias("aarmd"),
            F.lit(run_time.isoformat()).cast("timestamp_ntz").alias(RUN_TIME_COLUMN),
            F.lit(edition.name).alias("edition"),
        )
        for name, edition in editions.items()
        if logged_editions.get(name) != edition.name
    ]
    if new_entries:
        log_df = union_by_name(*existing_entries, *new_entries)
        draft.write_text(PUBLICATIONS, log_df, SEMICOLON, [RUN_TIME_COLUMN, "rapport"])
        draft.notes["logged"] = logged_editions | {
            name: edition.name for name, edition in editions.items()
        }
        log_folder.publish(draft)


def refresh_from_sources(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Ingest source changes, republish the affected reports, and log the new editions.

    ``output_dir`` may be the input folder. It gets a subfolder for each merged table, for the car,
    van, truck, bus and charger reports, and for the ``publications`` log. Once an edition is
    published, its latest month is logged with ``run_time`` as the timestamp. Charger workbooks are
    also merged if the input folder has a merged ``charger_outlets`` table; otherwise only monthly
    totals of the raw outlets are stored.

    An interrupted run leaves the previous reports readable, and the next run completes its work.
    Two concurrent runs either both take effect or one raises ``ConcurrentPublishError``. Returns
    all current figures of the four vehicle reports, whether or not this run rebuilt them.
    """
    root = OutputFolder.for_job(spark, "refresh_from_sources", output_dir).path
    run = ReportRun(spark, root, REPORTS)
    tables = merge_sources(spark, input_dir, root, chargers=True)
    try:
        run.republish(tables, get_source_versions(tables, REPORTS))
    finally:
        published_editions = ReportRun(spark, root, REPORTS).current
        log_editions(
            OutputFolder(spark, f"{root}/{PUBLICATIONS}"), published_editions, run_time
        )
    return union_published_figures(run.current)
