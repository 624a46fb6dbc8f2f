"""The national truck and bus reports, aggregated across all senders' workbooks."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.plans.buses.figures import bus_stock_mix, new_bus_mix
from fleetgauge.plans.deliveries.catalog import BUS_FOLDER, TRUCK_FOLDER
from fleetgauge.plans.deliveries.registers import Registers
from fleetgauge.plans.projections.figures import PROJECTED_TRUCKS
from fleetgauge.plans.reports.layout import (
    Figures,
    sum_over_senders,
    publish_figures,
    union_figures,
)
from fleetgauge.plans.reports.summaries import (
    PROJECTED_STOCK,
    build_projection_summary,
    summaries,
)
from fleetgauge.plans.trucks import figures as trucks
from fleetgauge.sources.editions import Edition
from fleetgauge.sources.tables import Inputs

TRUCK_FIGURE_SCHEMA = (
    "segment string, kind string, period date, fuel string, vehicles double, share double, "
    "net_change bigint, gap double"
)
BUS_FIGURE_SCHEMA = (
    "segment string, kind string, period date, fuel string, label string, vehicles bigint, "
    "share double"
)


def truck_figures(edition: Edition, read: Inputs) -> Figures:
    def build_workbook_summaries() -> Figures:
        registers = Registers(read)
        return {
            "national_counts": sum_over_senders(registers.truck_counts()),
            "skipped": registers.skipped(TRUCK_FOLDER),
        }

    projection_summary = build_projection_summary(edition, read, PROJECTED_TRUCKS)
    stored = edition.write_all(
        summaries(edition, TRUCK_FOLDER, build_workbook_summaries) | projection_summary
    )
    counts = stored["national_counts"]
    forecast = stored[PROJECTED_STOCK]
    return edition.write_all(
        {
            "truck_registration_mix": trucks.new_truck_mix(counts, []),
            "truck_year_end_stock": trucks.truck_stock_mix(counts, []),
            "truck_vs_forecast": trucks.electric_trucks_vs_forecast(counts, forecast),
            "truck_ytd_change": trucks.truck_change_since_december(counts, []),
        }
    )


def bus_figures(edition: Edition, read: Inputs) -> Figures:
    def build_workbook_summaries() -> Figures:
        registers = Registers(read)
        return {
            "national_registrations": sum_over_senders(registers.bus_registrations()),
            "national_stock": sum_over_senders(registers.bus_stock()),
            "skipped": registers.skipped(BUS_FOLDER),
        }

    stored = edition.write_all(summaries(edition, BUS_FOLDER, build_workbook_summaries))
    return edition.write_all(
        {
            "bus_registration_mix": new_bus_mix(stored["national_registrations"], []),
            "bus_year_end_stock": bus_stock_mix(stored["national_stock"], []),
        }
    )


def truck_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the truck report: new trucks and stock by segment, forecast and year-to-date change."""
    figures = publish_figures(spark, input_dir, output_dir, truck_figures)
    return union_figures(figures, TRUCK_FIGURE_SCHEMA)


def bus_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the quarterly bus report: new buses and stock by fuel and usage."""
    return union_figures(
        publish_figures(spark, input_dir, output_dir, bus_figures), BUS_FIGURE_SCHEMA
    )
