"""Publish the parsed truck counts and reconcile them against the workbook totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.aggregates import known_sum, sum_where
from fleetgauge.plans.deliveries.catalog import TRUCK_FOLDER
from fleetgauge.plans.deliveries.registers import Registers
from fleetgauge.plans.trucks.extracts import COUNT_COLUMN_KEYS
from fleetgauge.plans.vocabulary import SHEET_TOTAL
from fleetgauge.sources.editions import publish


def truck_extracts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish truck counts by sender, date, weight, body type and fuel, and list skipped sheets."""
    registers = Registers.of(spark, input_dir)
    counts = registers.truck_counts()
    skipped_sheets = registers.skipped(TRUCK_FOLDER)
    grouped = counts.groupBy("sender_id", *COUNT_COLUMN_KEYS, "fuel")
    totals = grouped.agg(F.sum("vehicles").alias("vehicles"))
    return publish(spark, output_dir, "truck_extracts", totals, skipped=skipped_sheets)


def truck_total_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find count columns whose total row is missing or does not match the sum of the fuel rows."""
    counts = Registers.of(spark, input_dir).truck_counts()
    is_total = F.col("fuel") == SHEET_TOTAL
    return (
        counts.groupBy("sender_id", *COUNT_COLUMN_KEYS)
        .agg(
            sum_where("vehicles", is_total).alias("stated"),
            known_sum("vehicles", ~is_total).alias("summed"),
        )
        .withColumn("difference", F.col("stated") - F.col("summed"))
        .filter(~F.col("difference").eqNullSafe(0))
    )
