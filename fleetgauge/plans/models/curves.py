"""Fit growth, adoption and seasonality models to each district's car time series."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName
from fleetgauge.functions.periods import month_index
from fleetgauge.operators.aggregates import known_sum
from fleetgauge.operators.fitting import (
    fit_exponential,
    fit_logistic,
    fit_seasonality,
    logistic_curve,
)
from fleetgauge.operators.series import with_net_change
from fleetgauge.plans.cubes.cells import (
    CubeCalendar,
    filter_all_cars,
    get_cube_cells,
    drop_fuel_total,
    electric_cars,
    filter_from_month,
    slice_cube,
)
from fleetgauge.plans.stock.forecasts import EXPECTED_ADDITIONS
from fleetgauge.plans.vocabulary import ALL_FUELS_CODE, is_electric_code
from fleetgauge.sources.editions import publish
from fleetgauge.sources.tables import read_table

DISTRICT_KEY = ["distrikt"]

# Fitted curves use the same January origin as the expected curve, so the two are comparable.
ORIGIN_YEAR = EXPECTED_ADDITIONS.base_year

MIN_GROWTH_MONTHS = 3


def _years_since_origin(period: ColumnOrName) -> Column:
    return (month_index(period) - ORIGIN_YEAR * 12) / 12


def _filter_positive_counts(cube: DataFrame) -> DataFrame:
    return cube.filter(F.col("indhold") > 0)


def growth_curve_fit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an exponential curve to each district's monthly net additions of electric cars."""
    cars = electric_cars(read_table(spark, input_dir, "stock_cube"))
    stock = get_cube_cells(
        filter_from_month(cars, ORIGIN_YEAR - 1, 12), together=DISTRICT_KEY
    )
    changes = with_net_change(stock, DISTRICT_KEY, "vehicles")
    parameters = (
        fit_exponential(
            changes, DISTRICT_KEY, _years_since_origin("period"), "net_change"
        )
        .filter(F.col("months") >= MIN_GROWTH_MONTHS)
        .withColumnRenamed("factor", "yearly_factor")
    )
    return publish(spark, output_dir, "growth_curve_fit", parameters)


def adoption_curve_fit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a logistic curve to each district's electric share of new cars; forecast a year ahead."""
    cube = read_table(spark, input_dir, "registration_cube")
    monthly = (
        get_cube_cells(
            _filter_positive_counts(drop_fuel_total(filter_all_cars(cube))),
            together=DISTRICT_KEY,
        )
        .groupBy("distrikt", "period")
        .agg(
            known_sum("vehicles", is_electric_code()).alias("electric"),
            known_sum("vehicles", ~is_electric_code()).alias("other"),
        )
    )
    curves = fit_logistic(
        monthly, DISTRICT_KEY, _years_since_origin("period"), "electric", "other"
    )
    t_latest = _years_since_origin(CubeCalendar.of(cube).latest)
    return curves.select(
        "distrikt",
        "months",
        F.exp("slope").alias("odds_factor"),
        (100 * logistic_curve(t_latest)).alias("share_latest"),
        (100 * logistic_curve(t_latest + 1)).alias("share_next_year"),
    )


def registration_seasonal_factors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decompose each district's car registrations into seasonal factors and yearly levels.

    ``full_year`` estimates the annual total from the observed months, so a year that is in
    progress or has missing months can be compared with complete ones.
    """
    cars = filter_all_cars(read_table(spark, input_dir, "registration_cube"))
    observed = get_cube_cells(
        _filter_positive_counts(slice_cube(cars, driv=ALL_FUELS_CODE)),
        together=DISTRICT_KEY,
    )
    return fit_seasonality(observed, DISTRICT_KEY, "vehicles").select(
        "distrikt",
        "period",
        "vehicles",
        "factor",
        (F.col("vehicles") / F.col("factor")).alias("adjusted"),
        (12 * F.col("level")).alias("full_year"),
    )
