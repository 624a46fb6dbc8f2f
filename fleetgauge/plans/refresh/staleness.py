"""Detect stale reports, whose latest source month differs from the latest month in the run log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.periods import format_period, month_label, parse_period
from fleetgauge.operators.combine import union_by_name
from fleetgauge.operators.series import MonthlySeries
from fleetgauge.plans.chargers.totals import read_district_outlets
from fleetgauge.plans.cubes.revisions import CUBE, DISTRICT_MONTHS
from fleetgauge.plans.deliveries import catalog
from fleetgauge.plans.refresh.log import RUN_LOG_TABLE
from fleetgauge.sources.tables import Inputs, read_table

# Report names used in the run log. The truck and bus reports use their delivery folder names.
CAR_REPORT = "Personbil"
TRUCK_REPORT = catalog.TRUCK_FOLDER
BUS_REPORT = catalog.BUS_FOLDER
CHARGER_REPORT = "Ladestander"


def read_source_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ``distrikt``, ``rapport`` and a ``day`` in each month that has source data.

    Merged sources are read from their district or file summaries, without scanning cells or sites.
    """

    def select_dates(
        df: DataFrame, district_col: str, report: Column, day: Column
    ) -> DataFrame:
        return df.select(district_col, report, day).toDF("distrikt", "rapport", "day")

    read = Inputs(spark, input_dir)
    merged_cube = read.store(CUBE)
    cube = DISTRICT_MONTHS.read(merged_cube) if merged_cube else read(CUBE)
    is_register = F.col("folder").isin(TRUCK_REPORT, BUS_REPORT)
    is_stock = catalog.file_kind() == catalog.STOCK
    files = catalog.describe_files(
        catalog.read_file_keys(read).filter(is_register & is_stock)
    )
    return union_by_name(
        select_dates(cube, "distrikt", F.lit(CAR_REPORT), parse_period("tid")),
        select_dates(files, "sender_id", F.col("folder"), F.col("as_of")),
        select_dates(
            read_district_outlets(read),
            "distrikt",
            F.lit(CHARGER_REPORT),
            F.col("period"),
        ),
    )


def compute_staleness(source_dates: DataFrame, run_log: DataFrame) -> DataFrame:
    """Compare the latest source and logged months, flagging any difference as stale."""
    logged = run_log.select(
        "distrikt", "rapport", parse_period("aarmd").alias("logged")
    )
    return (
        union_by_name(source_dates, logged)
        .groupBy("distrikt", "rapport")
        .agg(
            format_period(F.max("day")).alias("source_period"),
            format_period(F.max("logged")).alias("logged_period"),
        )
        .filter(F.isnotnull("source_period"))
        .withColumn("stale", ~F.col("source_period").eqNullSafe(F.col("logged_period")))
    )


def stale_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the latest source month with the latest logged month per district and report."""
    return compute_staleness(
        read_source_dates(spark, input_dir), read_table(spark, input_dir, RUN_LOG_TABLE)
    )


def report_period_context(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each report's first, previous and latest source month, with district counts.

    Far fewer districts in the latest month than in the previous one means that deliveries are still
    arriving, and that the national figures for the latest month are understated.
    """
    dates = read_source_dates(spark, input_dir).withColumn(
        "period", F.trunc("day", "month")
    )
    months = dates.groupBy("rapport", "period").agg(
        F.count_distinct("distrikt").alias("districts")
    )
    series = MonthlySeries(["rapport"])
    with_previous = months.filter(F.isnotnull("period")).withColumns(
        {
            f"previous_{name}": series.previous_observed(name)
            for name in ("period", "districts")
        }
    )
    return with_previous.groupBy("rapport").agg(
        F.min("period").alias("first_period"),
        F.max("previous_period").alias("previous_period"),
        F.max("period").alias("latest_period"),
        month_label(F.max("period")).alias("latest_label"),
        F.max_by("previous_districts", "period").alias("previous_districts"),
        F.max_by("districts", "period").alias("latest_districts"),
    )
