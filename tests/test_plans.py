"""Tests for the physical plan properties that determine whether a job scales to large inputs."""

import inspect
import re
from collections import defaultdict
from functools import cache

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from fleetgauge.jobs import JOBS
from fleetgauge.operators.pick import dedupe_first, latest
from fleetgauge.plans.deliveries.inbox import read_inbox
from fleetgauge.sources.editions import OutputFolder
from fleetgauge.sources.keyed import KeyedTable
from fleetgauge.sources.tables import read_table
from tests.support.ahead import run_in_background

QUERY_JOBS = [
    name
    for name, job in JOBS.items()
    if "output_dir" not in inspect.signature(job).parameters
]

ORCHESTRATION_JOBS = {
    "monthly_report_update",
    "national_headlines",
    "refresh_from_sources",
    "report_refresh",
}
TEXT_INPUT_JOBS = {"projection_files_load"}
PUBLISHING_JOBS = [
    name
    for name in JOBS
    if name not in {*QUERY_JOBS, *ORCHESTRATION_JOBS, *TEXT_INPUT_JOBS}
]

PYTHON_MODEL_JOBS = {"adoption_curve_fit", "registration_seasonal_factors"}

# These jobs end with an unpartitioned window over just one row per month, municipality or chart point.
GLOBAL_WINDOW_JOBS = {
    "growth_curve_tracking",
    "municipality_scorecard",
    "truck_vs_forecast",
}


def without_broadcasts(spark):
    """Return a new session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    return session


@pytest.fixture(scope="module")
def cluster_like(spark):
    return without_broadcasts(spark)


def get_plan_steps(df: DataFrame) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.sub(r"#\d+L?", "", line).lstrip(" :+-") for line in plan.splitlines()]


def filter_by_prefix(steps: list[str], *prefixes: str) -> list[str]:
    return [step for step in steps if step.startswith(prefixes)]


@pytest.fixture(scope="module")
def planned(request, cluster_like, small_dir):
    with run_in_background(
        request, lambda name: get_plan_steps(JOBS[name](cluster_like, small_dir))
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERY_JOBS)
def test_query_jobs_avoid_cross_joins_broadcasts_and_single_partition_shuffles(
    request, planned, name
):
    steps = planned[request.node.nodeid].result()
    assert not filter_by_prefix(
        steps, "CartesianProduct", "Broadcast", "BatchEvalPython"
    )
    assert bool(filter_by_prefix(steps, "ArrowEvalPython")) == (
        name in PYTHON_MODEL_JOBS
    )
    for step, child_step in zip(steps, steps[1:], strict=False):
        if (
            step.startswith("Exchange SinglePartition")
            and name not in GLOBAL_WINDOW_JOBS
        ):
            assert re.match(r"\w+Aggregate\(keys?=\[\]", child_step)


@pytest.fixture(scope="module")
def written_by(spark, small_dir):
    """Yield a function that runs a job without auto-broadcast and returns each Parquet write's plan."""
    plans = defaultdict(dict)
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        plans[writer._df.sparkSession][path] = get_plan_steps(writer._df)
        original_parquet(writer, path, **options)

    @cache
    def run_job(name: str) -> dict[str, list[str]]:
        session = without_broadcasts(spark)
        JOBS[name](session, small_dir)
        return plans[session]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        yield run_job


@pytest.fixture(scope="module")
def published(request, written_by):
    with run_in_background(request, lambda name: written_by(name)) as futures:
        yield futures


@pytest.mark.parametrize("name", PUBLISHING_JOBS)
def test_publishing_jobs_avoid_cross_joins_and_single_partition_shuffles(
    request, published, small_dir, name
):
    for steps in published[request.node.nodeid].result().values():
        assert not filter_by_prefix(
            steps, "CartesianProduct", "BroadcastNestedLoop", "BatchEvalPython"
        )
        scans = [
            scan for scan in filter_by_prefix(steps, "FileScan") if small_dir in scan
        ]
        if any("codebook" not in scan and "projections" not in scan for scan in scans):
            for step, child_step in zip(steps, steps[1:], strict=False):
                if step.startswith("Exchange SinglePartition"):
                    assert re.match(r"\w+Aggregate\(keys?=\[(age)?\]", child_step)


@pytest.mark.parametrize("cube", ["stock_cube", "registration_cube"])
def test_vehicle_report_rescans_cube_only_for_invalid_months(written_by, cube):
    steps = [step for plan in written_by("car_report").values() for step in plan]
    counts_scan, quarantine_scan = (
        scan
        for scan in filter_by_prefix(steps, "FileScan")
        if f"{cube}.parquet" in scan
    )
    assert "hentet" not in counts_scan
    assert re.search(r"PushedFilters: \[[^]]*Not\(In\(tid, \[\d{4}M", quarantine_scan)


@pytest.mark.parametrize("table", ["import_rows", "truck_rows", "skipped_sheets"])
def test_initial_merge_parses_cells_without_joins(written_by, table):
    plans = written_by("workbook_inbox_merge")
    (steps,) = (steps for path, steps in plans.items() if path.endswith(f"/{table}"))
    assert not [step for step in steps if "Join" in step]


def test_initial_merge_shuffles_raw_cube_once_without_hash_aggregation(written_by):
    plans = written_by("cube_revision_merge")
    (steps,) = (steps for path, steps in plans.items() if path.endswith("/cells"))
    (scan,) = (
        scan
        for scan in filter_by_prefix(steps, "FileScan")
        if "stock_cube.parquet" in scan
    )
    after_scan = steps[: steps.index(scan)]
    assert len(filter_by_prefix(after_scan, "Exchange")) == 1 and not filter_by_prefix(
        after_scan, "HashAggregate"
    )


def test_merged_cube_read_prunes_partitions_without_shuffles_or_joins(
    cluster_like, small_dir
):
    steps = get_plan_steps(
        JOBS["cube_revision_merge"](cluster_like, small_dir).filter("tid = '2024M05'")
    )
    assert not [step for step in steps if re.search("Exchange|Join", step)]
    scans = [step for step in steps if "FileScan" in step]
    assert scans and all(
        re.search(r"PartitionFilters: \[[^]]*2024M05", scan) for scan in scans
    )


def test_workbook_bytes_are_shuffled_once_unsorted_and_decoded_in_parallel(
    spark, medium_dir
):
    files_df = read_inbox(spark, medium_dir)
    steps = get_plan_steps(files_df)
    shuffles_and_sorts = [
        s for s in filter_by_prefix(steps, "Exchange", "Sort ") if "sender_id" not in s
    ]
    assert len(shuffles_and_sorts) == 2 and all(
        "Exchange hashpartitioning(origin" in step for step in shuffles_and_sorts
    )
    num_partitions = files_df.select(F.spark_partition_id()).distinct().count()
    assert num_partitions >= min(8, spark.sparkContext.defaultParallelism)


def test_files_are_filtered_before_rows_are_aggregated(spark, small_dir):
    steps = get_plan_steps(JOBS["bus_year_end_stock"](spark, small_dir))
    (aggregate_index,) = [
        i for i, step in enumerate(steps) if "partial_collect_list" in step
    ]
    assert filter_by_prefix(steps[aggregate_index:], "BroadcastHashJoin")
    assert not filter_by_prefix(steps[aggregate_index:], "Exchange")


def test_snapshot_code_and_month_filters_are_pushed_down(cluster_like, small_dir):
    steps = get_plan_steps(JOBS["stock_vs_forecast"](cluster_like, small_dir))
    (scan,) = [
        step for step in filter_by_prefix(steps, "FileScan") if "stock_cube" in step
    ]
    assert "EqualTo(driv,20225)" in scan and re.search(
        r"In\(tid, \[\d{4}M12,\d{4}M\d\d\]\)", scan
    )
    assert "hentet" not in scan and "omraade" not in scan


def test_district_series_need_one_sort_and_no_shuffle_after_explode(spark, small_dir):
    steps = get_plan_steps(JOBS["monthly_net_additions"](spark, small_dir))
    after_explode = steps[
        : steps.index(filter_by_prefix(steps, "Generate posexplode")[0])
    ]
    assert not filter_by_prefix(after_explode, "Exchange")
    assert len(filter_by_prefix(after_explode, "Sort")) == 1


@pytest.mark.parametrize(
    "name", ["truck_stock_history", "bus_year_end_stock", "stale_reports"]
)
def test_folder_filter_is_pushed_down_but_file_name_parsing_is_not(
    cluster_like, small_dir, name
):
    steps = get_plan_steps(JOBS[name](cluster_like, small_dir))
    scans = [
        step for step in filter_by_prefix(steps, "FileScan") if "sheet_cells" in step
    ]
    assert scans
    for scan in scans:
        assert (
            re.search(r"(EqualTo|In)\(folder,", scan) and "regexp_extract" not in scan
        )


def test_dedupe_first_applies_partial_group_limit_before_shuffle(spark, small_dir):
    run_log_df = read_table(spark, small_dir, "run_log")
    steps = get_plan_steps(dedupe_first(run_log_df, ["rapport"], [F.desc("aarmd")]))
    child_step = steps[steps.index(filter_by_prefix(steps, "Exchange")[0]) + 1]
    assert child_step.startswith("WindowGroupLimit") and child_step.endswith("Partial")


def test_keyed_table_range_filter_prunes_partitions_in_every_edition(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    years_df = spark.range(3).withColumn("v", F.lit(1))
    table = KeyedTable("t", "id", keys=["id"])
    for _ in range(3):
        with output.new_edition() as edition:
            table.upsert(edition, years_df)
    latest_df = table.read(edition).filter(F.col("id") >= latest(years_df, "id"))
    scans = filter_by_prefix(get_plan_steps(latest_df), "FileScan")
    assert scans and all(
        re.search(r"PartitionFilters: \[[^]]*id >= ", scan) for scan in scans
    )
