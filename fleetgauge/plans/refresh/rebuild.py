"""Rebuild the reports that are stale, and record the runs."""

from datetime import datetime
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.parallel import run_concurrently
from fleetgauge.plans.refresh import staleness
from fleetgauge.plans.refresh.log import (
    ENTRY_KEY,
    RUN_LOG_TABLE,
    RUN_TIME_COLUMN,
    append_run_log,
    merge_log_entries,
    write_log,
)
from fleetgauge.plans.reports.chargers import charger_report
from fleetgauge.plans.reports.heavy import bus_report, truck_report
from fleetgauge.plans.reports.vehicles import car_report
from fleetgauge.sources.editions import OutputFolder
from fleetgauge.sources.folders import checkpoint_to_shared_folder
from fleetgauge.sources.tables import read_table

REPORT_JOBS = {
    staleness.CAR_REPORT: car_report,
    staleness.TRUCK_REPORT: truck_report,
    staleness.BUS_REPORT: bus_report,
    staleness.CHARGER_REPORT: charger_report,
}

# No job reads the clock, so that any call can be repeated. The command line passes the real time.
DEFAULT_RUN_TIME = datetime(2025, 10, 15, 6)


def _get_due_reports(runs: DataFrame, log: DataFrame, run_time: Column) -> list[str]:
    """The stale reports, except those that an earlier attempt at this same run has logged."""
    logged_by_this_run = (
        log.filter(F.col(RUN_TIME_COLUMN) == run_time).select("rapport").distinct()
    )
    never_logged = runs.join(
        log.select(*ENTRY_KEY).distinct(), list(ENTRY_KEY), "left_anti"
    )
    stale = runs.select("rapport").distinct()
    due = stale.subtract(logged_by_this_run).union(never_logged.select("rapport"))
    return sorted(due.agg(F.collect_set("rapport")).first()[0])


def report_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild each report that is stale for any district, log it, and return the stored log.

    ``output_dir`` gets a folder per report and one for the log. A report is logged as soon as it
    is published, and one that fails doesn't hold up the others. Calling again with the same
    ``run_time`` goes on with the reports not yet logged. ``added`` marks the entries that the input
    table ``run_log`` lacks.
    """
    root = OutputFolder.for_job(spark, "report_refresh", output_dir).path
    stored = OutputFolder(spark, f"{root}/{RUN_LOG_TABLE}")
    history = read_table(spark, input_dir, RUN_LOG_TABLE)
    log = merge_log_entries(history, stored)
    now = F.lit(run_time.isoformat()).cast("timestamp_ntz")
    stale = staleness.compute_staleness(
        staleness.read_source_dates(spark, input_dir), log
    ).filter("stale")
    runs = checkpoint_to_shared_folder(
        stale.select("distrikt", "rapport", "source_period", now).toDF(
            *ENTRY_KEY, RUN_TIME_COLUMN
        )
    )
    published, log_lock = [], Lock()

    def record(*reports: str) -> None:
        with log_lock, stored.new_edition() as edition:
            published.extend(reports)
            write_log(
                edition,
                append_run_log(log, runs.filter(F.col("rapport").isin(published))),
            )

    def rebuild(report: str) -> None:
        job = REPORT_JOBS[report]
        job(spark, input_dir, f"{root}/{job.__name__}")
        record(report)

    if due := _get_due_reports(runs, log, now):
        run_concurrently(spark, [partial(rebuild, report) for report in due])
    else:
        record()
    old_keys = history.select(*ENTRY_KEY).distinct().withColumn("added", F.lit(False))
    return (
        stored.read(RUN_LOG_TABLE)
        .join(old_keys, list(ENTRY_KEY), "left")
        .fillna({"added": True})
    )
