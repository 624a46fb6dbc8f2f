"""The national charger report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.combine import ratio_join
from fleetgauge.operators.series import with_net_change
from fleetgauge.plans.chargers import exports
from fleetgauge.plans.chargers.figures import monthly_outlets
from fleetgauge.plans.chargers.totals import OUTLETS, read_national_outlets
from fleetgauge.plans.cubes.cells import (
    electric_cars,
    filter_from_month,
    aggregate_counts,
)
from fleetgauge.plans.cubes.totals import read_national_cube
from fleetgauge.plans.reports.layout import Figures, publish_figures
from fleetgauge.plans.reports.summaries import summaries
from fleetgauge.plans.vocabulary import FIRST_REPORT_YEAR
from fleetgauge.sources.editions import Edition
from fleetgauge.sources.tables import Inputs

# Output column name for each power class.
CLASS_COLUMNS = {
    name: name.lower()
    for name in (exports.NORMAL, exports.FAST, exports.RAPID, exports.UNKNOWN)
}


def _with_month_end(figure: DataFrame) -> DataFrame:
    return figure.select(
        F.last_day("period").alias("month_end"), *figure.drop("period").columns
    )


def charger_figures(edition: Edition, read: Inputs) -> Figures:
    def build_outlet_summaries() -> Figures:
        outlets, undated = read_national_outlets(read)
        return {
            "monthly_outlets": monthly_outlets(outlets, ["power_class"]),
            "quarantine": undated,
        }

    cube = filter_from_month(read_national_cube(read, "stock_cube"), FIRST_REPORT_YEAR)
    cube_summary = {"monthly_electric_cars": aggregate_counts(electric_cars(cube), [])}
    stored = edition.write_all(
        summaries(edition, OUTLETS, build_outlet_summaries) | cube_summary
    )
    by_class = stored["monthly_outlets"]
    totals = monthly_outlets(by_class, [])
    pivoted = (
        by_class.groupBy("period")
        .pivot("power_class", list(CLASS_COLUMNS))
        .sum("outlets")
    )
    cars = stored["monthly_electric_cars"].withColumnRenamed(
        "vehicles", "electric_cars"
    )
    per_outlet = ratio_join(
        cars, totals, ["period"], "cars_per_outlet", digits=2, how="right"
    )
    return edition.write_all(
        {
            "totals": _with_month_end(with_net_change(totals, [], "outlets")),
            "power_classes": _with_month_end(pivoted.withColumnsRenamed(CLASS_COLUMNS)),
            "cars_per_outlet": _with_month_end(per_outlet.drop("outlets")),
        }
    )


def charger_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the charger report: monthly outlets, their power classes and cars per outlet."""
    figures = publish_figures(spark, input_dir, output_dir, charger_figures)
    return (
        figures["totals"]
        .join(figures["power_classes"], "month_end")
        .join(figures["cars_per_outlet"], "month_end")
        .select(
            "month_end",
            "outlets",
            *CLASS_COLUMNS.values(),
            "net_change",
            "electric_cars",
            "cars_per_outlet",
        )
    )
