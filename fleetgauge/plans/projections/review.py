"""Compare the current and previous projection editions with each other and with actuals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.categories import recode, rename_labels
from fleetgauge.functions.periods import month_start
from fleetgauge.functions.text import collapse_spaces
from fleetgauge.operators.aggregates import sum_where
from fleetgauge.plans import vocabulary as words
from fleetgauge.plans.cubes.cells import slice_cube, get_snapshot_cells, with_fuel_group
from fleetgauge.plans.projections.figures import (
    CURRENT_EDITION_SUFFIX,
    STOCK,
    TOTAL,
    is_valid_row,
)
from fleetgauge.plans.stock.forecasts import PROJECTED_TYPES
from fleetgauge.sources.tables import Inputs

PREVIOUS_EDITION_SUFFIX = "_kf24.csv"
POINT_KEY = ["distrikt", "type_navn", "fuel", "aar"]

# Maps fuel groups to the projection's labels, where they differ.
PROJECTED_FUELS = {words.PLUG_IN_HYBRID: "Plug-in Hybrid", words.OTHER_FUELS: "Øvrige"}


def get_observed_stock(
    cube: DataFrame, codebook: DataFrame, years: list[int]
) -> DataFrame:
    """Return the ``actual`` December car and van stock for ``years``, with projection labels."""
    year_end_months = [month_start(F.lit(year), F.lit(12)) for year in years]
    stock = slice_cube(cube, biltype=list(PROJECTED_TYPES), brug=words.ALL_USES)
    cells = with_fuel_group(
        get_snapshot_cells(stock, year_end_months), codebook
    ).withColumns(
        {
            "type_navn": recode("biltype", PROJECTED_TYPES),
            "fuel": rename_labels("fuel", PROJECTED_FUELS),
            "aar": F.year("period"),
        }
    )
    return cells.groupBy(*POINT_KEY).agg(F.sum("vehicles").alias("actual"))


def projection_edition_review(
    spark: SparkSession,
    input_dir: str,
    old_edition: str = PREVIOUS_EDITION_SUFFIX,
    new_edition: str = CURRENT_EDITION_SUFFIX,
) -> DataFrame:
    """Compare each district's projected stock between two editions and against actuals.

    Returns one row per district, vehicle type, fuel and year in either edition. A sum over no rows
    is null, as is a ratio with a null operand or a zero denominator. The cube is read only for
    December of each projected year.
    """
    read_input = Inputs(spark, input_dir)
    file_name = F.col("file_name")
    files = {"old_vehicles": STOCK + old_edition, "new_vehicles": STOCK + new_edition}
    projections = read_input("projections").filter(file_name.isin(*files.values()))
    # Only four-digit years have a month code, which bounds the rows collected to the driver.
    years = (
        projections.select("aar")
        .filter(F.col("aar").between(0, 9999))
        .distinct()
        .collect()
    )
    projected = (
        projections.withColumn("fuel", collapse_spaces("drivmiddel"))
        .filter(is_valid_row() & F.isnotnull("type_navn") & (F.col("fuel") != TOTAL))
        .groupBy(*POINT_KEY)
        .agg(
            *(
                sum_where("vaerdi", file_name == name).alias(col)
                for col, name in files.items()
            )
        )
    )
    observed = get_observed_stock(
        read_input("stock_cube"), read_input("codebook"), [year for (year,) in years]
    )
    return projected.join(observed, POINT_KEY, "left").withColumns(
        {
            "new_to_old": F.try_divide("new_vehicles", "old_vehicles"),
            "old_to_actual": F.try_divide("old_vehicles", "actual"),
            "new_to_actual": F.try_divide("new_vehicles", "actual"),
        }
    )
