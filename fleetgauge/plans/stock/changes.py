"""Changes in vehicle stock: year-to-date, seasonal and month-over-month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import spell_number
from fleetgauge.functions.periods import parse_month_code, month_index
from fleetgauge.operators.pick import period_of_extreme
from fleetgauge.operators.series import (
    MonthlySeries,
    compare_by_calendar_month,
    seasonal_series,
    with_net_change,
    ytd_change,
)
from fleetgauge.operators.yearfold import sum_packed, unpack_years
from fleetgauge.plans import vocabulary as words
from fleetgauge.plans.cubes.cells import (
    CubeCalendar,
    pivot_cells_by_year,
    filter_from_month,
    aggregate_counts,
    read_stock,
    slice_cube,
    with_fuel_group,
)
from fleetgauge.sources.tables import read_table

MUNICIPAL_FLEET_KEYS = ("omraade", "biltype")
DISTRICT_SERIES_KEYS = ("distrikt", "biltype", "fuel")

# Number of years before the current one that are included in a seasonal mean.
SEASONAL_YEARS = 5


def _aggregate_named_fuel_stock(by_fuel: DataFrame, keys: Sequence[str]) -> DataFrame:
    named_fuels = by_fuel.filter(F.col("fuel") != words.OTHER_FUELS)
    return named_fuels.groupBy(*keys, "period", "fuel").agg(
        F.sum("vehicles").alias("vehicles")
    )


def change_since_december(
    counts: DataFrame, codebook: DataFrame, keys: Sequence[str], calendar: CubeCalendar
) -> DataFrame:
    """Compute each year's change from the previous December to the cube's latest calendar month."""
    fuel = F.when(words.is_fossil(), words.FOSSIL).otherwise(F.col("fuel"))
    by_fuel = with_fuel_group(counts, codebook, keep_total=True).withColumn(
        "fuel", fuel
    )
    stock = _aggregate_named_fuel_stock(by_fuel, keys)
    changes = ytd_change(stock, [*keys, "fuel"], "vehicles", calendar.month)
    return changes.filter(F.year("period") >= words.FIRST_REPORT_YEAR)


def seasonal_additions(
    counts: DataFrame, codebook: DataFrame, keys: Sequence[str], calendar: CubeCalendar
) -> DataFrame:
    """Compute net additions by calendar month: this year, last year and a recent-years mean."""
    series_keys = [*keys, "fuel"]
    stock = _aggregate_named_fuel_stock(
        with_fuel_group(counts, codebook, keep_total=True), keys
    )
    changes = with_net_change(stock, series_keys, "vehicles")
    profile = seasonal_series(changes, series_keys, calendar.year, SEASONAL_YEARS)
    return profile.select(*keys, "kind", "period", "fuel", "net_change")


def stock_ytd_change(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each municipality's year-to-date stock change with the same period of prior years."""
    cube, calendar = read_stock(spark, input_dir)
    _, month = parse_month_code("tid")
    history = filter_from_month(
        slice_cube(cube, brug=words.ALL_USES), words.FIRST_REPORT_YEAR - 1, 12
    )
    endpoints = history.filter(month.isin(calendar.month, 12))
    counts = aggregate_counts(endpoints, [*MUNICIPAL_FLEET_KEYS, "driv"])
    codebook = read_table(spark, input_dir, "codebook")
    return change_since_december(counts, codebook, MUNICIPAL_FLEET_KEYS, calendar)


def fastest_growth_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each fuel's year of highest year-to-date growth, alongside the latest year."""
    changes = stock_ytd_change(spark, input_dir).withColumn("aar", F.year("period"))
    return changes.groupBy(*MUNICIPAL_FLEET_KEYS, "fuel").agg(
        period_of_extreme("aar", "net_change").alias("fastest_year"),
        F.max("net_change").alias("fastest_change"),
        F.max("aar").alias("latest_year"),
        F.max_by("net_change", "aar").alias("latest_change"),
    )


def seasonal_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute monthly net additions per municipality: this year, last year and a five-year mean."""
    cube, calendar = read_stock(spark, input_dir)
    history = filter_from_month(cube, calendar.year - SEASONAL_YEARS - 1, 12)
    counts = aggregate_counts(
        slice_cube(history, brug=words.ALL_USES), [*MUNICIPAL_FLEET_KEYS, "driv"]
    )
    codebook = read_table(spark, input_dir, "codebook")
    return seasonal_additions(counts, codebook, MUNICIPAL_FLEET_KEYS, calendar)


def district_fuel_stock(cube: DataFrame, codebook: DataFrame) -> DataFrame:
    """Return monthly stock per district, vehicle type and fuel group, partitioned by series."""
    pivoted = pivot_cells_by_year(
        slice_cube(cube, brug=words.ALL_USES), together=["distrikt", "biltype"]
    )
    by_fuel = with_fuel_group(pivoted, codebook, keep_total=True)
    stock = unpack_years(sum_packed(by_fuel, DISTRICT_SERIES_KEYS), "vehicles")
    return stock.select(*DISTRICT_SERIES_KEYS, "period", "vehicles")


def monthly_net_additions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return district stock with monthly and yearly changes and a three-month mean change."""
    cube = read_table(spark, input_dir, "stock_cube")
    stock = district_fuel_stock(cube, read_table(spark, input_dir, "codebook"))
    # Both window passes order by the same precomputed column, so the rows are sorted only once.
    series = MonthlySeries(DISTRICT_SERIES_KEYS, "month_index")
    change_cols = {
        "change_1": series.period_diff("vehicles", 1),
        "change_12": series.period_diff("vehicles", 12),
        "pct_1": series.pct_change("vehicles", 1),
        "pct_12": series.pct_change("vehicles", 12),
    }
    trend_cols = {
        "mean_3": F.rint(series.moving_average("change_1", 3)).cast("bigint"),
        "change_observed": F.col("vehicles") - series.previous_observed("vehicles"),
    }
    indexed = stock.withColumn("month_index", month_index("period"))
    return indexed.withColumns(change_cols).withColumns(trend_cols).drop("month_index")


def _net_changes_since_last_year(
    cube: DataFrame, codebook: DataFrame, calendar: CubeCalendar
) -> DataFrame:
    stock = district_fuel_stock(
        filter_from_month(cube, calendar.year - 2, 12), codebook
    )
    return with_net_change(stock, DISTRICT_SERIES_KEYS, "vehicles")


def months_below_prior_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count this year's months with a lower net stock change than the same month last year."""
    cube, calendar = read_stock(spark, input_dir)
    changes = _net_changes_since_last_year(
        cube, read_table(spark, input_dir, "codebook"), calendar
    )
    is_below = F.col("current") < F.col("previous")
    return (
        compare_by_calendar_month(
            changes, DISTRICT_SERIES_KEYS, calendar.year, SEASONAL_YEARS
        )
        .filter("observed")
        .groupBy(*DISTRICT_SERIES_KEYS)
        .agg(
            F.count(is_below).cast("int").alias("months_compared"),
            F.count_if(is_below).cast("int").alias("months_below"),
        )
        .withColumn("in_words", spell_number("months_below"))
    )


def stock_change_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each district's months of lowest and highest net change across this year and last."""
    cube, calendar = read_stock(spark, input_dir)
    codebook = read_table(spark, input_dir, "codebook")
    return (
        _net_changes_since_last_year(cube, codebook, calendar)
        .filter(F.isnotnull("net_change"))
        .groupBy(*DISTRICT_SERIES_KEYS)
        .agg(
            F.min("net_change").alias("lowest_change"),
            period_of_extreme("period", "net_change", largest=False).alias(
                "lowest_period"
            ),
            F.max("net_change").alias("highest_change"),
            period_of_extreme("period", "net_change").alias("highest_period"),
        )
    )
