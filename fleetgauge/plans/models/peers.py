"""Cluster districts into peer groups by the fuel mix of their car stock."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.aggregates import subset_percentage
from fleetgauge.operators.clustering import KMeans
from fleetgauge.plans.cubes.cells import (
    filter_all_cars,
    read_stock,
    get_snapshot_cells,
    with_fuel_group,
)
from fleetgauge.plans.vocabulary import DIESEL, ELECTRIC, PETROL
from fleetgauge.sources.editions import OutputFolder
from fleetgauge.sources.tables import read_table

FUEL_MIX_FEATURES = {"electric": ELECTRIC, "petrol": PETROL, "diesel": DIESEL}

# The tolerance is in percentage points.
PEER_GROUP_KMEANS = KMeans(
    features=tuple(FUEL_MIX_FEATURES), clusters=4, tolerance=0.05
)


def fuel_mixes(cube: DataFrame, codebook: DataFrame, month: Column) -> DataFrame:
    """Compute the percentage of electric, petrol and diesel cars per district for ``month``."""
    cells = get_snapshot_cells(filter_all_cars(cube), [month])
    shares = (
        subset_percentage("vehicles", F.col("fuel") == fuel).alias(name)
        for name, fuel in FUEL_MIX_FEATURES.items()
    )
    by_district = with_fuel_group(cells, codebook).groupBy("distrikt")
    mixes = by_district.agg(F.sum("vehicles").alias("cars"), *shares)
    return mixes.filter(F.col("cars") > 0).drop("cars")


def district_fuel_clusters(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group districts into four clusters by fuel mix, and write the centroids to ``centres``."""
    cube, calendar = read_stock(spark, input_dir)
    codebook = read_table(spark, input_dir, "codebook")
    with OutputFolder.for_job(
        spark, "district_fuel_clusters", output_dir
    ).new_edition() as edition:
        mixes = edition.write("fuel_mixes", fuel_mixes(cube, codebook, calendar.latest))
        assignments = PEER_GROUP_KMEANS.assign(mixes, identity="distrikt")
        centroids = assignments.groupBy("cluster").agg(
            F.count("*").alias("districts"),
            *(F.avg(feature).alias(feature) for feature in FUEL_MIX_FEATURES)
        )
        return edition.write_all({"districts": assignments, "centres": centroids})[
            "districts"
        ]
