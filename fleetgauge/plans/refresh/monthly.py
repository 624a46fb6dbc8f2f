"""Monthly job: ingest deliveries, republish the vehicle reports and compare with the baseline."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.aggregates import max_where
from fleetgauge.operators.combine import union_with_source
from fleetgauge.parallel import run_concurrently
from fleetgauge.plans.refresh.current import (
    VEHICLE_REPORTS,
    ReportRun,
    merge_sources,
    union_published_figures,
    get_source_versions,
)
from fleetgauge.sources.editions import Edition, OutputFolder, publish
from fleetgauge.sources.tables import MAINTAINED_TABLES, Inputs, get_last_merge

POINT_KEY = ("report", "figure", "segment", "kind", "period", "fuel")
VALUE_COLUMNS = ("vehicles", "share", "net_change", "gap")


def compare_editions(points_df: DataFrame) -> DataFrame:
    """Return one row per data point: new and ``old_`` values, and which ``edition`` contains it."""
    is_new = F.col("edition") == "new"
    return points_df.groupBy(*POINT_KEY).agg(
        F.when(F.count("*") > 1, "both").otherwise(F.max("edition")).alias("edition"),
        *(max_where(column, is_new).alias(column) for column in VALUE_COLUMNS),
        *(
            max_where(column, ~is_new).alias(f"old_{column}")
            for column in VALUE_COLUMNS
        ),
    )


def _get_baseline_editions(
    run: ReportRun, given: Inputs, root: str
) -> dict[str, Edition]:
    """Return editions built from the ``given`` inputs, reusing published ones that match."""
    versions = get_source_versions(given, VEHICLE_REPORTS)
    reused_editions = {
        name: run.current[name]
        for name in versions
        if run.is_built_from(name, versions[name])
    }
    baseline_run = ReportRun(given.spark, f"{root}/before_merge", VEHICLE_REPORTS)
    baseline_run.republish(
        given,
        {
            name: sources
            for name, sources in versions.items()
            if name not in reused_editions
        },
    )
    return baseline_run.current | reused_editions


def monthly_report_update(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge revisions and workbooks, republish the four vehicle reports, and compare editions.

    ``output_dir`` gets a subfolder for each merged table, the registration totals, each report and
    the ``comparison``. Each is updated atomically, and tables or reports with unchanged sources are
    skipped. The baseline edition reflects the input folder at the start of the run, using its merged
    tables if present, regardless of later changes to the raw files. If ``output_dir`` is the input
    folder, those tables come from the previous run and are also visible to all other jobs.
    """
    root = OutputFolder.for_job(spark, "monthly_report_update", output_dir).path
    run = ReportRun(spark, root, VEHICLE_REPORTS)
    baseline = Inputs(
        spark,
        input_dir,
        {name: get_last_merge(spark, input_dir, name) for name in MAINTAINED_TABLES},
    )
    merge_task = partial(merge_sources, spark, input_dir, root, chargers=False)
    merged_tables, old_editions = run_concurrently(
        spark, [merge_task, partial(_get_baseline_editions, run, baseline, root)]
    )
    run.republish(merged_tables, get_source_versions(merged_tables, VEHICLE_REPORTS))
    figures_by_edition = {
        "old": union_published_figures(old_editions),
        "new": union_published_figures(run.current),
    }
    comparison_df = compare_editions(union_with_source(figures_by_edition, "edition"))
    return publish(spark, f"{root}/comparison", "comparison", comparison_df)
