"""Publish the cleaned counts from the used-car import workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.plans.deliveries.catalog import IMPORT_FOLDER
from fleetgauge.plans.deliveries.registers import Registers
from fleetgauge.plans.imports.extracts import DELIVERY_KEY
from fleetgauge.sources.editions import publish


def used_import_extracts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write used-car imports by sender, date range and fuel; list invalid files in ``skipped``."""
    registers = Registers.of(spark, input_dir)
    counts = registers.import_counts()
    skipped = registers.skipped(IMPORT_FOLDER)
    totals = counts.groupBy(*DELIVERY_KEY, "fuel").agg(
        F.sum("vehicles").alias("vehicles")
    )
    return publish(spark, output_dir, "used_import_extracts", totals, skipped=skipped)
