"""Publish the normalised counts extracted from the bus workbooks."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.plans.deliveries import catalog
from fleetgauge.plans.deliveries.registers import Registers
from fleetgauge.sources.editions import publish


def _get_skipped_files(registers: Registers, file_kind: str) -> DataFrame:
    return registers.skipped(catalog.BUS_FOLDER).filter(
        catalog.file_kind() == file_kind
    )


def bus_stock_extracts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each year's last bus stock by sender, usage and fuel, plus the skipped sheets."""
    registers = Registers.of(spark, input_dir)
    stock_df = registers.bus_stock()
    skipped_df = _get_skipped_files(registers, catalog.STOCK)
    return publish(
        spark, output_dir, "bus_stock_extracts", stock_df, skipped=skipped_df
    )


def bus_registration_extracts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish registrations by sender, completed quarter, usage and fuel, plus skipped sheets."""
    registers = Registers.of(spark, input_dir)
    registrations_df = registers.bus_registrations()
    skipped_df = _get_skipped_files(registers, catalog.REGISTRATIONS)
    return publish(
        spark,
        output_dir,
        "bus_registration_extracts",
        registrations_df,
        skipped=skipped_df,
    )
