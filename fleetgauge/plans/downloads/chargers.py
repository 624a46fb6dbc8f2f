"""Download tables for the charger report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.periods import month_abbreviation, year_label
from fleetgauge.plans.downloads.sheets import Sheet, publish_download
from fleetgauge.plans.reports.chargers import CLASS_COLUMNS, charger_figures
from fleetgauge.plans.reports.layout import Figures


def _build_charger_sheets(figures: Figures) -> dict[str, Sheet]:
    def build_monthly_sheet(df: DataFrame, columns: dict[str, str]) -> Sheet:
        month_label = F.concat_ws(
            " ", month_abbreviation("month_end"), year_label("month_end")
        )
        return Sheet(df, {"Måned (ultimo)": month_label} | columns, ["month_end"])

    total_columns = {"Ladepunkter": "outlets", "Ladepunkter (udvikling)": "net_change"}
    power_class_columns = {"Måned (dato format)": "month_end"} | CLASS_COLUMNS
    cars_per_outlet = figures["cars_per_outlet"].filter(F.isnotnull("electric_cars"))
    return {
        "Figur 1": build_monthly_sheet(figures["totals"], total_columns),
        "Figur 2": build_monthly_sheet(figures["power_classes"], power_class_columns),
        "Figur 3": build_monthly_sheet(
            cars_per_outlet, {"Elbiler pr ladepunkt": "cars_per_outlet"}
        ),
    }


def charger_download_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the charger report as three semicolon-delimited files with one row per month."""
    return publish_download(
        spark, input_dir, output_dir, charger_figures, _build_charger_sheets
    )
