"""Comparisons of electrification across districts and municipalities."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import percent
from fleetgauge.operators.aggregates import histogram, known_sum, subset_percentage
from fleetgauge.operators.combine import union_by_name
from fleetgauge.operators.yearfold import aggregate_months
from fleetgauge.plans.chargers.exports import drop_supplement_overlap
from fleetgauge.plans.chargers.totals import read_exports
from fleetgauge.plans.cubes.cells import (
    CubeCalendar,
    filter_all_cars,
    filter_unsuppressed_rows,
    get_cube_cells,
    drop_fuel_total,
    electric_cars,
    pivot_cells_by_year,
    filter_from_month,
    aggregate_counts,
    scan_cube,
    get_snapshot_cells,
)
from fleetgauge.plans.vocabulary import ALL_USES, is_electric_code
from fleetgauge.sources.tables import read_table

HISTOGRAM_BINS = 30
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the number of districts.
QUANTILE_ACCURACY = 1000


def electric_stock_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build an equal-width histogram of the districts' monthly electric car stock."""
    cars = electric_cars(read_table(spark, input_dir, "stock_cube"))
    min_stock, max_stock = (
        filter_unsuppressed_rows(cars).agg(F.min("indhold"), F.max("indhold")).first()
    )
    bins = histogram(
        get_cube_cells(cars), "vehicles", HISTOGRAM_BINS, min_stock or 0, max_stock or 0
    )
    return bins.filter(F.lit(min_stock is not None))


def electric_share_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate percentiles of districts' electric share of stock, by month and type."""
    cube = drop_fuel_total(scan_cube(spark, input_dir, "stock_cube", brug=ALL_USES))
    monthly = aggregate_months(
        pivot_cells_by_year(cube),
        ["distrikt", "biltype"],
        lambda vehicles: {
            "stock": F.sum(vehicles),
            "electric": known_sum(vehicles, is_electric_code()),
        },
    )
    shares = monthly.filter(F.col("stock") > 0).withColumn(
        "share", percent("electric", "stock")
    )
    quantiles = F.percentile_approx(
        "share", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return shares.groupBy("biltype", "period").agg(
        F.count("*").alias("districts"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def municipality_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank municipalities by electric share of car stock, with new-car share and outlet count."""
    stock, registrations = (
        drop_fuel_total(filter_all_cars(read_table(spark, input_dir, name)))
        for name in ("stock_cube", "registration_cube")
    )
    calendar = CubeCalendar.of(stock)
    new_cars = aggregate_counts(
        filter_from_month(registrations, calendar.year), ["omraade", "driv"]
    )
    outlets = drop_supplement_overlap(read_exports(spark, input_dir))
    combined = union_by_name(
        get_snapshot_cells(stock, [calendar.latest], "omraade"),
        new_cars.filter(F.year("period") == calendar.year).withColumnRenamed(
            "vehicles", "new"
        ),
        outlets.filter(F.col("period") == calendar.latest).select("omraade", "outlets"),
    )
    metrics = combined.groupBy("omraade").agg(
        F.sum("vehicles").alias("stock"),
        subset_percentage("vehicles", is_electric_code(), digits=1).alias(
            "stock_share"
        ),
        subset_percentage("new", is_electric_code(), digits=1).alias("new_share"),
        F.sum("outlets").alias("outlets"),
    )
    # An unpartitioned window is safe here: there is one row per municipality, about 100 in total.
    rank = F.rank().over(Window.orderBy(F.desc("stock_share")))
    return metrics.filter(F.col("stock") > 0).select(
        "omraade", "stock_share", "new_share", rank.alias("place"), "outlets"
    )
