"""Electric vehicle stock compared with the projection and an expected growth curve."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.categories import recode
from fleetgauge.functions.periods import previous_december
from fleetgauge.operators.aggregates import known_sum
from fleetgauge.operators.combine import union_by_name
from fleetgauge.operators.series import (
    MonthlySeries,
    compare_by_calendar_month,
    with_net_change,
)
from fleetgauge.operators.targets import (
    GrowthCurve,
    actual_vs_forecast,
    curve_deviation,
)
from fleetgauge.plans import vocabulary as words
from fleetgauge.plans.cubes.cells import (
    get_cube_cells,
    electric_cars,
    filter_from_month,
    aggregate_counts,
    read_stock,
    slice_cube,
    get_snapshot_cells,
)
from fleetgauge.plans.projections.figures import (
    PROJECTED_CARS,
    PROJECTED_VANS,
    get_projected_electric_stock,
)
from fleetgauge.plans.stock.changes import SEASONAL_YEARS
from fleetgauge.sources.tables import read_table

# Maps the cube's vehicle type codes to the names used in the projection.
PROJECTED_TYPES = {words.CARS: PROJECTED_CARS, words.VANS: PROJECTED_VANS}

# Projected monthly net additions of electric cars, and the range of years tracked against them.
EXPECTED_ADDITIONS = GrowthCurve(base=2467, rate=0.1713, base_year=2022)
TRACKED_YEARS = (2023, 2026)


def stock_vs_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare districts' electric cars and vans (last December and latest) with two forecasts."""
    cube, calendar = read_stock(spark, input_dir)
    latest = calendar.latest
    electric_stock = slice_cube(
        cube,
        biltype=tuple(PROJECTED_TYPES),
        brug=words.ALL_USES,
        driv=words.ELECTRIC_CODE,
    )
    cells = get_snapshot_cells(electric_stock, [previous_december(latest), latest])
    projections = read_table(spark, input_dir, "projections")
    return actual_vs_forecast(
        cells.withColumn("type_navn", recode("biltype", PROJECTED_TYPES)),
        get_projected_electric_stock(projections, *PROJECTED_TYPES.values()),
        keys=["distrikt", "type_navn"],
        value="vehicles",
        latest_period=latest,
        december_day=1,
    )


def year_end_outlook(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate whether each district is on track to meet this year's electric car forecast.

    The outlook is the latest stock plus the district's mean net change for each remaining
    calendar month.
    """
    cube, calendar = read_stock(spark, input_dir)
    cars = electric_cars(cube)
    history = get_cube_cells(
        filter_from_month(cars, calendar.year - SEASONAL_YEARS - 1, 12), ["distrikt"]
    )
    changes = with_net_change(history, ["distrikt"], "vehicles")
    seasonal_stats = compare_by_calendar_month(
        changes, ["distrikt"], calendar.year, SEASONAL_YEARS
    )
    forecast = get_projected_electric_stock(
        read_table(spark, input_dir, "projections"), PROJECTED_CARS
    )
    combined = union_by_name(
        get_snapshot_cells(cars, [calendar.latest]),
        seasonal_stats.filter(F.col("month_no") > calendar.month).select(
            "distrikt", "mean"
        ),
        forecast.filter(F.col("aar") == calendar.year).withColumnRenamed(
            "vehicles", "forecast"
        ),
    )
    return (
        combined.groupBy("distrikt")
        .agg(
            F.sum("vehicles").alias("latest_vehicles"),
            (F.sum("vehicles") + known_sum("mean")).alias("outlook"),
            F.sum("forecast").alias("forecast"),
        )
        .filter(F.isnotnull("latest_vehicles"))
        .withColumn("on_track", F.col("outlook") >= F.col("forecast"))
    )


def growth_curve_tracking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare national monthly net additions of electric cars with the expected growth curve."""
    stock = aggregate_counts(
        electric_cars(read_table(spark, input_dir, "stock_cube")), []
    )
    # The aggregate has only one row per month, so these windows need no partition key.
    national_series = MonthlySeries([])
    expected = EXPECTED_ADDITIONS.expected("period")
    return (
        with_net_change(stock, [], "vehicles")
        .withColumn(
            "mean_3",
            F.rint(national_series.moving_average("net_change", 3)).cast("bigint"),
        )
        .filter(F.isnotnull("net_change") & F.year("period").between(*TRACKED_YEARS))
        .select("period", "net_change", expected.alias("expected"), "mean_3")
        .withColumn(
            "deviation_pct", curve_deviation(national_series, "net_change", "expected")
        )
    )
