"""Test that cubes with many cells per core are packed in fixed-size tasks without changing results."""

import re

import pytest
from pyspark.sql import functions as F

from fleetgauge.jobs import JOBS
from fleetgauge.operators.yearfold import ROWS_PER_TASK_SETTING
from fleetgauge.plans.cubes import quality
from fleetgauge.sources.tables import read_table
from tests.support.compare import assert_matches_sql
from tests.support.statements import get_sql_statement
from tests.support.tables import ELECTRIC, TOTAL, cube_row, write_tables

pytestmark = pytest.mark.usefixtures("side_by_side")

CELLS_PER_DISTRICT = 4


def make_fold_session(spark, rows_per_task: int):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, str(rows_per_task))
    return session


def district_cells(num_districts: int) -> list[tuple]:
    """Build two months of cube rows per district, with the second month's total overstated by one."""
    counts = [
        ("01", ELECTRIC, 1),
        ("01", TOTAL, 1),
        ("02", ELECTRIC, 3),
        ("02", TOTAL, 4),
    ]
    return [
        cube_row(f"2024M{month}", count, fuel, district)
        for district in range(num_districts)
        for month, fuel, count in counts
    ]


@pytest.mark.parametrize("tasks_per_core", [3, 9])
def test_districts_per_task_stay_bounded_as_cubes_grow(spark, tmp_path, tasks_per_core):
    num_districts = 50 * tasks_per_core * spark.sparkContext.defaultParallelism
    cells = district_cells(num_districts)
    input_dir = write_tables(tmp_path, stock_cube=cells, registration_cube=cells)
    balance_df = quality.stock_flow_balance(
        make_fold_session(spark, 50 * 2 * CELLS_PER_DISTRICT), input_dir
    )
    balance_pdf = balance_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert balance_pdf.groupby("task")["distrikt"].nunique().max() < 100
    assert len(balance_pdf) == 2 * num_districts and set(
        balance_pdf["net_outflow"]
    ) == {1}


@pytest.mark.parametrize(
    "name",
    ["stock_flow_balance", "cube_total_check", "monthly_net_additions", "van_report"],
)
def test_repartitioning_preserves_results(spark, awkward_dir, name):
    num_cells = read_table(spark, awkward_dir, "stock_cube").count()
    session = make_fold_session(
        spark, max(1, num_cells // (8 * spark.sparkContext.defaultParallelism))
    )
    assert assert_matches_sql(
        JOBS[name](session, awkward_dir), awkward_dir, get_sql_statement(name)
    )


@pytest.mark.parametrize("tasks_per_core", [3, 9])
def test_total_check_partition_count_scales_with_cube_size(
    spark, tmp_path, tasks_per_core
):
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    input_dir = write_tables(tmp_path, stock_cube=2 * district_cells(50 * num_tasks))
    cube_df = read_table(
        make_fold_session(spark, 50 * 2 * CELLS_PER_DISTRICT), input_dir, "stock_cube"
    )
    mismatches_df = quality.find_total_mismatches(cube_df)
    plan = mismatches_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange hashpartitioning\(.*?(\d+)\)", plan) == [
        str(num_tasks)
    ]
    assert "Aggregate" not in plan.partition("Exchange")[2]
    actual = [(row.tid, row.stated, row.summed) for row in mismatches_df.collect()]
    assert actual == [("2024M02", 4, 3)] * 50 * num_tasks
