"""Tests for cross-job consistency and invariants such as idempotence and determinism."""

import pytest
from pyspark.sql import functions as F

from fleetgauge.jobs import JOBS
from fleetgauge.operators.numbering import with_row_number
from fleetgauge.plans.refresh.log import append_run_log
from fleetgauge.sources.tables import read_table
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import TOTAL, cube_row, write_tables

pytestmark = pytest.mark.usefixtures("side_by_side")

MARKET_KEYS = ["omraade", "biltype", "brug"]


def test_shares_sum_to_100_percent(spark, small_dir):
    mix_df = JOBS["registration_mix"](spark, small_dir).filter(F.isnotnull("share"))
    groups = (
        mix_df.groupBy(*MARKET_KEYS, "kind", "period")
        .agg(F.sum("share"), F.count("*"))
        .collect()
    )
    assert groups and all(
        abs(total - 100) <= 0.0501 * fuel_count for *_, total, fuel_count in groups
    )


def test_aggregating_fuels_and_months_preserves_vehicle_totals(spark, small_dir):
    by_fuel_df = JOBS["registration_mix"](spark, small_dir).filter("kind = 'year'")
    by_code_df = JOBS["registration_quarter_totals"](spark, small_dir).filter(
        F.col("driv") != TOTAL
    )
    assert_same_rows(
        by_fuel_df.groupBy(*MARKET_KEYS, F.year("period")).sum("vehicles"),
        collect_rows(
            by_code_df.groupBy(*MARKET_KEYS, F.year("period")).sum("known_sum")
        ),
    )


def test_monthly_changes_sum_to_ytd_change(spark, tmp_path):
    stock_by_month = {"2023M12": 100, "2024M01": 97, "2024M02": 120, "2024M03": 121}
    input_dir = write_tables(
        tmp_path, stock_cube=[cube_row(*item) for item in stock_by_month.items()]
    )
    monthly_sum_df = JOBS["seasonal_profile"](spark, input_dir).agg(F.sum("net_change"))
    ytd_df = JOBS["stock_ytd_change"](spark, input_dir).select("net_change")
    assert collect_rows(monthly_sum_df) == collect_rows(ytd_df) == [(21,)]


def test_far_future_month_does_not_overflow_growth_curve(spark, tmp_path):
    stock_by_month = {"2022M12": 0, "2023M01": 2928, "9998M11": 1, "9998M12": 2}
    input_dir = write_tables(
        tmp_path, stock_cube=[cube_row(*item) for item in stock_by_month.items()]
    )
    tracking_df = JOBS["growth_curve_tracking"](spark, input_dir).drop("period")
    assert collect_rows(tracking_df) == [(2928, 2928, None, 0.0)]


def test_append_run_log_is_idempotent(spark, awkward_dir):
    entries_df = read_table(spark, awkward_dir, "run_log")
    appended_df = append_run_log(entries_df.filter("distrikt < 5"), entries_df)
    assert_same_rows(append_run_log(appended_df, entries_df), collect_rows(appended_df))


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("series_coverage", "stock_cube"),
        ("adoption_curve_fit", "registration_cube"),
        ("rail_target_breaches", "rail_rates"),
        ("reliability_page_rows", "report_pages"),
        ("workbook_decode", "workbook_files"),
    ],
)
def test_duplicates_and_file_layout_do_not_affect_results(
    spark, tmp_path, small_dir, name, table
):
    df = read_table(spark, small_dir, table)
    df.union(df).union(df).repartition(7).write.parquet(
        str(tmp_path / f"{table}.parquet")
    )
    assert_same_rows(
        JOBS[name](spark, str(tmp_path)), collect_rows(JOBS[name](spark, small_dir))
    )


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, small_dir):
    rates_df = read_table(spark, small_dir, "rail_rates")
    numbered_df = with_row_number(rates_df, ["operator_id"], ["aar"], "line_no")
    expected = collect_rows(numbered_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(numbered_df, expected)
