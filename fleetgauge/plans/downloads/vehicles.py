"""CSV downloads for the car and van reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.categories import ordinal_to_label, recode, rename_labels
from fleetgauge.functions.danish import MONTHS
from fleetgauge.functions.periods import snapshot_label, year_label
from fleetgauge.operators.pick import latest
from fleetgauge.operators.shares import bucket_label
from fleetgauge.plans import vocabulary as words
from fleetgauge.plans.downloads import sheets
from fleetgauge.plans.downloads.sheets import Sheet
from fleetgauge.plans.reports.layout import Figures
from fleetgauge.plans.reports.vehicles import car_figures, van_cube_figures
from fleetgauge.plans.stock.changes import SEASONAL_YEARS

# Fuel sort order, matching the chart legends, and the short label for each usage category.
FUEL_ORDER = (
    words.OTHER_FUELS,
    words.PETROL,
    words.DIESEL,
    words.FOSSIL,
    words.PLUG_IN_HYBRID,
    words.ELECTRIC,
    words.ALL_FUELS,
)
USAGE_LABELS = {
    words.ALL_USES: "I alt",
    words.HOUSEHOLDS: "I hus",
    words.BUSINESS: "I erh",
}


def _build_change_sheets(
    figures: Figures, year: str, month: str, fossil: str
) -> dict[str, Sheet]:
    """Build the stock change sheets shared by the car and van reports.

    ``year`` and ``month`` are column headers, and ``fossil`` is the label for fossil fuels.
    """
    mean_start_year = (F.year("period") - SEASONAL_YEARS + 1).cast("string")
    mean_label = F.concat(
        mean_start_year, F.lit("-"), year_label("period"), F.lit(" (gennemsnit)")
    )
    series_label = F.when(F.col("kind") == "mean", mean_label).otherwise(
        year_label("period")
    )
    point_cols = {
        "titel": sheets.format_point_title(),
        "kilde": sheets.point_source_label("DST"),
    }
    return {
        "Figur 4": Sheet(
            figures["stock_vs_forecast"],
            point_cols | {"antal": "vehicles"},
            [sheets.is_forecast(), "period"],
        ),
        "Figur 5": Sheet(
            figures["stock_ytd_change"],
            {
                year: year_label("period"),
                "drivmiddel": rename_labels("fuel", {words.FOSSIL: fossil}),
                "Antal": "vehicles",
                "udvikling": "net_change",
            },
            sheets.period_fuel_order(FUEL_ORDER),
        ),
        "Figur 6": Sheet(
            figures["seasonal_profile"],
            {
                year: series_label,
                month: ordinal_to_label(F.month("period"), MONTHS),
                "drivmiddel": "fuel",
                "udvikling": "net_change",
            },
            [series_label, "fuel", "period"],
        ),
    }


def _build_car_sheets(figures: Figures) -> dict[str, Sheet]:
    new_cars = figures["registration_mix"]
    used_cars = figures["used_import_mix"]
    used_cars = used_cars.withColumn("label", bucket_label(latest(used_cars, "period")))
    base_cols = {"år": "label", "drivmiddel": "fuel"}
    count_cols = base_cols | {"antal": "vehicles"}
    share_cols = base_cols | {"andel": "share"}
    sort_keys = [sheets.is_latest_bucket(), *sheets.period_fuel_order(FUEL_ORDER)]
    return {
        "Figur 1.1": Sheet(new_cars, count_cols, sort_keys),
        "Figur 1.2": Sheet(used_cars, count_cols, sort_keys),
        "Figur 2.1": Sheet(new_cars, share_cols, sort_keys),
        "Figur 2.2": Sheet(used_cars, share_cols, sort_keys),
        "Figur 3": Sheet(
            figures["year_end_stock"], count_cols, sheets.period_fuel_order(FUEL_ORDER)
        ),
        **_build_change_sheets(
            figures, year="år", month="måned", fossil="Fossil biler"
        ),
    }


def _build_van_sheets(figures: Figures) -> dict[str, Sheet]:
    base_cols = {
        "brug": recode("brug", USAGE_LABELS),
        "aar": "label",
        "drivmiddel": "fuel",
    }
    sort_keys = [
        "brug",
        sheets.is_latest_bucket(),
        *sheets.period_fuel_order(FUEL_ORDER),
    ]
    opening_year = snapshot_label("period", year_first=True, opening=True)
    return {
        "Figur 1": Sheet(
            figures["registration_mix"], base_cols | {"antal": "vehicles"}, sort_keys
        ),
        "Figur 2": Sheet(
            figures["registration_mix"], base_cols | {"andel": "share"}, sort_keys
        ),
        "Figur 3": Sheet(
            figures["year_end_stock"].filter(F.col("brug") == words.ALL_USES),
            {"aar": opening_year, "drivmiddel": "fuel", "antal": "vehicles"},
            sheets.period_fuel_order(FUEL_ORDER),
        ),
        **_build_change_sheets(
            figures, year="aar", month="maaned", fossil="Fossil varebiler"
        ),
    }


def car_download_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the car report as eight sorted, semicolon-delimited files labelled in Danish."""
    return sheets.publish_download(
        spark, input_dir, output_dir, car_figures, _build_car_sheets
    )


def van_download_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the van report as six sorted, semicolon-delimited files, with new vans by usage."""
    return sheets.publish_download(
        spark, input_dir, output_dir, van_cube_figures, _build_van_sheets
    )
