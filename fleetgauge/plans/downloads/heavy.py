"""Download tables for the truck and bus reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.periods import (
    month_label,
    quarter_label,
    snapshot_label,
    year_label,
)
from fleetgauge.functions.text import sentence_case
from fleetgauge.operators.pick import latest
from fleetgauge.operators.shares import bucket_label
from fleetgauge.plans import vocabulary as words
from fleetgauge.plans.buses.figures import ALL_USAGES, USAGE_PREFIX
from fleetgauge.plans.deliveries.catalog import COMBINED, HEAVY, LIGHT
from fleetgauge.plans.downloads import sheets
from fleetgauge.plans.downloads.sheets import Sheet
from fleetgauge.plans.reports.heavy import bus_figures, truck_figures
from fleetgauge.plans.reports.layout import Figures
from fleetgauge.plans.trucks.figures import ALL_WEIGHTS, FEATURED_BODY_TYPES

# Fuel order matches the chart legends. Sheets by body type or usage use the reverse order.
FUEL_ORDER = (
    words.SHEET_TOTAL,
    words.OTHER_FUELS,
    words.DIESEL,
    words.GAS,
    words.ELECTRIC,
)
_FUEL_COLUMNS = {"drivmiddel": "fuel", "antal": "vehicles", "andel": "share"}


def _build_truck_sheets(figures: Figures) -> dict[str, Sheet]:
    registrations = figures["truck_registration_mix"]
    stock = figures["truck_year_end_stock"]
    segment = F.col("segment")
    is_latest = sheets.is_latest_bucket()
    starred_label = bucket_label(latest(registrations.filter(is_latest), "period"))
    plain_label = F.when(is_latest, month_label("period")).otherwise(
        year_label("period")
    )
    stock_label = snapshot_label("period")
    body_type_columns = {"kassori": sentence_case(segment)}
    fuel_asc_order = sheets.period_fuel_order(FUEL_ORDER)
    fuel_desc_order = sheets.period_fuel_order(FUEL_ORDER[::-1])

    weight_class_sheets = {}
    for name, weight in {COMBINED: ALL_WEIGHTS, LIGHT: LIGHT, HEAVY: HEAVY}.items():
        weight_class_sheets[f"Figur 1 og 2 {name}"] = Sheet(
            registrations.filter(segment == weight),
            {"år": starred_label} | _FUEL_COLUMNS,
            [is_latest, *fuel_asc_order],
        )
        weight_class_sheets[f"Figur 3 {name}"] = Sheet(
            stock.filter(segment == weight),
            {"år": stock_label} | _FUEL_COLUMNS,
            fuel_asc_order,
        )
    point_columns = {
        "kilde": sheets.point_source_label("Bilstatistik"),
        "dato": sheets.format_point_title("Ultimo "),
    }
    return weight_class_sheets | {
        "Figur 4": Sheet(
            figures["truck_vs_forecast"],
            point_columns | {"antal": "vehicles"},
            [sheets.is_forecast(), "period"],
        ),
        "Figur 5": Sheet(
            figures["truck_ytd_change"],
            {"år": year_label("period"), "drivmiddel": "fuel", "antal": "net_change"},
            fuel_asc_order,
        ),
        "Figur 6": Sheet(
            registrations.filter(segment.isin(*FEATURED_BODY_TYPES)),
            {"år": plain_label} | body_type_columns | _FUEL_COLUMNS,
            [segment, is_latest, *fuel_desc_order],
        ),
        "Figur 7": Sheet(
            stock.filter(segment.isin(*FEATURED_BODY_TYPES)),
            {"år": stock_label} | body_type_columns | _FUEL_COLUMNS,
            [segment, *fuel_desc_order],
        ),
    }


def _build_bus_sheets(figures: Figures) -> dict[str, Sheet]:
    registrations = figures["bus_registration_mix"]
    stock = figures["bus_year_end_stock"]
    is_overall = F.col("segment") == ALL_USAGES
    is_latest = sheets.is_latest_bucket()
    year_first_label = F.coalesce(
        F.when(is_latest, quarter_label("period", year_first=True)), "label"
    )
    usage_label = sentence_case(F.substr("segment", F.lit(len(USAGE_PREFIX) + 1)))
    usage_columns = {"ANVENDELSE": usage_label, "år": "label"} | _FUEL_COLUMNS
    fuel_asc_order = sheets.period_fuel_order(FUEL_ORDER)
    fuel_desc_order = sheets.period_fuel_order(FUEL_ORDER[::-1])
    return {
        "Figur 1": Sheet(
            registrations.filter(is_overall & ~is_latest),
            {"år": "label", "drivmiddel": "fuel", "antal": "vehicles"},
            fuel_asc_order,
        ),
        "Figur 2": Sheet(
            registrations.filter(is_overall),
            {"år": year_first_label, "drivmiddel": "fuel", "andel": "share"},
            [is_latest, *fuel_asc_order],
        ),
        "Figur 3": Sheet(
            stock.filter(is_overall), {"år": "label"} | _FUEL_COLUMNS, fuel_asc_order
        ),
        "Figur 4": Sheet(
            registrations.filter(~is_overall),
            usage_columns,
            ["segment", is_latest, *fuel_desc_order],
        ),
        "Figur 5": Sheet(
            stock.filter(~is_overall), usage_columns, ["segment", *fuel_desc_order]
        ),
    }


def truck_download_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the truck report as ten sorted semicolon-delimited files, by weight and body type."""
    return sheets.publish_download(
        spark, input_dir, output_dir, truck_figures, _build_truck_sheets
    )


def bus_download_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the bus report as five sorted semicolon-delimited files, overall and by usage."""
    return sheets.publish_download(
        spark, input_dir, output_dir, bus_figures, _build_bus_sheets
    )
