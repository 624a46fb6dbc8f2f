"""Electric and business shares of new registrations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import percent
from fleetgauge.operators.aggregates import known_sum, subset_percentage, sum_where
from fleetgauge.operators.pick import filter_extreme_rows
from fleetgauge.plans import vocabulary as words
from fleetgauge.plans.cubes.cells import (
    CubeCalendar,
    get_cube_cells,
    drop_fuel_total,
    filter_from_month,
    aggregate_counts,
    scan_cube,
    slice_cube,
)
from fleetgauge.plans.registrations.mix import MUNICIPAL_MARKET_KEY
from fleetgauge.sources.tables import read_table


def van_usage_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the business share of new vans and the electric share by usage, per district and year."""
    vans = scan_cube(
        spark, input_dir, "registration_cube", biltype=words.VANS, brug=words.USAGES
    )
    cells = get_cube_cells(
        filter_from_month(drop_fuel_total(vans), words.FIRST_REPORT_YEAR)
    )
    all_vans, household, business = (
        F.when(F.col("brug") == usage, F.col("vehicles"))
        for usage in (words.ALL_USES, words.HOUSEHOLDS, words.BUSINESS)
    )
    is_electric = words.is_electric_code()
    return cells.groupBy("distrikt", F.year("period").alias("aar")).agg(
        known_sum(all_vans).alias("all_vans"),
        known_sum(household).alias("household"),
        known_sum(business).alias("business"),
        percent(known_sum(business), known_sum(all_vans), digits=1).alias(
            "business_share"
        ),
        subset_percentage(household, is_electric, digits=1).alias(
            "household_electric_share"
        ),
        subset_percentage(business, is_electric, digits=1).alias(
            "business_electric_share"
        ),
    )


def record_electric_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the month with the highest electric share in each municipality, including ties."""
    cube = drop_fuel_total(read_table(spark, input_dir, "registration_cube"))
    monthly = (
        aggregate_counts(cube, [*MUNICIPAL_MARKET_KEY, "driv"])
        .groupBy(*MUNICIPAL_MARKET_KEY, "period")
        .agg(
            sum_where("vehicles", words.is_electric_code()).alias("electric"),
            F.sum("vehicles").alias("total"),
        )
        .filter(F.isnotnull("electric") & (F.col("total") > 0))
        .withColumn("share", percent("electric", "total", digits=1))
    )
    first_peak_month = F.min("period").over(Window.partitionBy(*MUNICIPAL_MARKET_KEY))
    peak_months = filter_extreme_rows(monthly, MUNICIPAL_MARKET_KEY, "share")
    return peak_months.withColumn("is_first", F.col("period") == first_peak_month)


def electric_share_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each district's electric share of new registrations, with a column per recent year.

    ``share_y0`` is the latest year, ``share_y1`` the year before, and so on.
    """
    cube = read_table(spark, input_dir, "registration_cube")
    latest_year = CubeCalendar.of(cube).year
    by_fuel = drop_fuel_total(slice_cube(cube, brug=words.ALL_USES))
    cells = get_cube_cells(
        filter_from_month(by_fuel, latest_year - words.RECENT_YEARS + 1)
    )
    shares = (
        subset_percentage(
            F.when(F.year("period") == latest_year - year_offset, F.col("vehicles")),
            words.is_electric_code(),
            digits=1,
        ).alias(f"share_y{year_offset}")
        for year_offset in range(words.RECENT_YEARS)
    )
    return cells.groupBy("distrikt", "biltype").agg(
        latest_year.alias("latest_year"), *shares
    )
