"""Total car sales: new registrations plus used imports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.periods import in_recent_years
from fleetgauge.operators.aggregates import max_where
from fleetgauge.operators.combine import union_by_name
from fleetgauge.operators.pick import latest, period_of_extreme
from fleetgauge.operators.shares import (
    LATEST_BUCKET,
    annual_with_latest,
    share_of_total,
)
from fleetgauge.plans.cubes.cells import (
    filter_all_cars,
    get_cube_cells,
    drop_fuel_total,
    aggregate_counts,
    with_fuel_group,
)
from fleetgauge.plans.deliveries.registers import Registers
from fleetgauge.plans.vocabulary import RECENT_YEARS
from fleetgauge.sources.folders import checkpoint_to_shared_folder
from fleetgauge.sources.tables import read_table


def compute_total_sales_mix(new_cars: DataFrame, used_cars: DataFrame) -> DataFrame:
    """Combine national counts of new and used ``vehicles`` by ``period`` and ``fuel``.

    The latest bucket uses the earlier of the two inputs' latest months, to avoid partial totals.
    """
    count_cols = ["new_vehicles", "used_vehicles"]
    sales = union_by_name(
        new_cars.withColumnRenamed("vehicles", "new_vehicles"),
        used_cars.withColumnRenamed("vehicles", "used_vehicles"),
    )
    monthly = checkpoint_to_shared_folder(
        sales.groupBy(F.trunc("period", "month").alias("period"), "fuel").agg(
            *(F.sum(c).alias(c) for c in count_cols)
        )
    )
    common_month = monthly.agg(
        F.least(*(max_where("period", F.isnotnull(c)) for c in count_cols))
    )
    is_recent = in_recent_years(
        F.year("period"), F.year(latest(monthly, "period")), RECENT_YEARS
    )
    return (
        annual_with_latest(monthly, ["fuel"], count_cols, common_month.scalar())
        .filter(is_recent | (F.col("kind") == LATEST_BUCKET))
        .select(
            "kind", "period", "fuel", *(F.zeroifnull(c).alias(c) for c in count_cols)
        )
        .withColumn("vehicles", F.col("new_vehicles") + F.col("used_vehicles"))
        .withColumn("share", share_of_total("vehicles", ["kind", "period"], digits=1))
    )


def best_sales_year(registrations: DataFrame, used_cars: DataFrame) -> DataFrame:
    """Return the recent year with the most sales per district, breaking ties by earliest year."""
    new_cars = get_cube_cells(drop_fuel_total(filter_all_cars(registrations)))
    sales = union_by_name(
        new_cars, used_cars.withColumnRenamed("sender_id", "distrikt")
    )
    yearly = checkpoint_to_shared_folder(
        sales.groupBy("distrikt", F.year("period").alias("aar")).agg(
            F.sum("vehicles").alias("total")
        )
    )
    latest_year = latest(yearly, "aar")
    return (
        yearly.filter(in_recent_years("aar", latest_year, RECENT_YEARS))
        .groupBy("distrikt")
        .agg(
            period_of_extreme("aar", "total").alias("peak_year"),
            F.max("total").alias("peak_total"),
            max_where("total", F.col("aar") == latest_year - 1).alias(
                "last_year_total"
            ),
        )
    )


def car_total_sales_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return national new and used car sales by fuel for recent years and the latest common month."""
    new_cars = aggregate_counts(
        filter_all_cars(read_table(spark, input_dir, "registration_cube")), ["driv"]
    )
    return compute_total_sales_mix(
        with_fuel_group(new_cars, read_table(spark, input_dir, "codebook")),
        Registers.of(spark, input_dir).import_flow(),
    )


def peak_sales_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each district's recent peak year for new plus used car sales, and last year's total."""
    used_cars = Registers.of(spark, input_dir).import_flow()
    return best_sales_year(read_table(spark, input_dir, "registration_cube"), used_cars)
