"""Forecast each district's electric car registrations six months ahead.

Most districts register too few cars a month to estimate their own seasonality or trend. The model
is therefore an ensemble of four base forecasts, three of which use national data. Its weights are
fitted on backtests of the base forecasts over all earlier half-years.

Months are bucketed into half-years counting back from the latest month. A month's features come
only from earlier half-years, so the latest one, the holdout set, cannot leak into its own forecast.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import ratio
from fleetgauge.functions.periods import month_index
from fleetgauge.operators.aggregates import known_sum
from fleetgauge.plans.cubes.cells import CubeCalendar, get_cube_cells, electric_cars
from fleetgauge.sources.editions import OutputFolder
from fleetgauge.sources.tables import read_table

HORIZON_MONTHS = 6

# The forecast half-year plus the three preceding half-years used for its lag features.
SPAN_MONTHS = HORIZON_MONTHS * (1 + 3)

BASE_FORECASTS = ("yearly_share", "recent_share", "own_season", "recent_level")

# L2 regularisation strength. Shrinks towards equal weights, and dominates when data is scarce.
RIDGE_PENALTY = 1.0


def build_monthly_history(cube: DataFrame, latest_month: Column) -> DataFrame:
    """Build a monthly ``actual`` series per district, filling missing months with 0.

    ``age`` is the number of months before ``latest_month``. Only districts with a count before
    the holdout period are included. ``oldest`` is the age of a district's first month, extended
    if needed to cover the lookback window of the holdout period.
    """
    age = F.col("age")
    cells = get_cube_cells(electric_cars(cube), together=["distrikt"])
    counts_by_age = F.map_from_entries(F.collect_list(F.struct(age, "vehicles")))
    actual = F.zeroifnull(F.try_element_at("counts", age))
    return (
        cells.withColumn("age", month_index(latest_month) - month_index("period"))
        .groupBy("distrikt")
        .agg(F.max(age).alias("oldest"), counts_by_age.alias("counts"))
        .filter(F.col("oldest") >= HORIZON_MONTHS)
        .withColumn("oldest", F.greatest("oldest", F.lit(SPAN_MONTHS - 1)))
        .withColumn("age", F.explode(F.sequence(F.lit(0), "oldest")))
        .select("distrikt", "oldest", "age", actual.alias("actual"))
    )


def _with_lag_features(
    history: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add the struct ``output_col`` of lag features, computed only from earlier half-years."""
    half_year_window = Window.partitionBy(*keys).orderBy(
        F.floor(F.col("age") / HORIZON_MONTHS)
    )

    def sum_over_lags(min_lag: int, max_lag: int) -> Column:
        return F.sum("actual").over(half_year_window.rangeBetween(min_lag, max_lag))

    lag_features = F.struct(
        sum_over_lags(1, 1).alias("half_year"),
        sum_over_lags(1, 2).alias("year"),
        sum_over_lags(3, 3).alias("half_year_a_year_ago"),
        F.lead("actual", 12)
        .over(Window.partitionBy(*keys).orderBy("age"))
        .alias("same_month"),
    )
    return history.withColumn(output_col, lag_features)


def compute_base_forecasts(history: DataFrame) -> DataFrame:
    """Compute the four base forecasts and the prior-year ``baseline`` for each target month."""
    totals = history.groupBy("age").agg(F.sum("actual").alias("actual"))
    national_features = _with_lag_features(totals, [], "country").select(
        "age", "country"
    )
    district, country = F.col("own"), F.col("country")
    yoy_factor = F.coalesce(
        ratio(country.half_year, country.half_year_a_year_ago), F.lit(1.0)
    )
    national_forecast = country.same_month * yoy_factor
    forecasts = (
        F.zeroifnull(ratio(district.year, country.year)) * national_forecast,
        F.zeroifnull(ratio(district.half_year, country.half_year)) * national_forecast,
        district.same_month * yoy_factor,
        district.half_year / HORIZON_MONTHS,
    )
    return (
        _with_lag_features(history, ["distrikt"], "own")
        .filter(
            F.col("age") - F.col("age") % HORIZON_MONTHS + SPAN_MONTHS - 1
            <= F.col("oldest")
        )
        # Safe to broadcast: one row per month, and four-digit years bound the number of months.
        .join(F.broadcast(national_features), "age")
        .withColumns(dict(zip(BASE_FORECASTS, forecasts, strict=True)))
        .withColumn("baseline", district.same_month)
        .drop("own", "country", "oldest")
    )


def fit_ensemble_weights(training: DataFrame) -> dict[str, float]:
    """Fit the ensemble weights by weighted least squares with a ridge penalty.

    Spark aggregates the normal equations, and only those are collected and solved on the driver.
    A count's variance grows with its size, so large districts are downweighted. The sums use
    decimals so that they are independent of row order and the weights are deterministic.
    """
    sample_weight = 1 / (1 + F.abs("recent_level"))
    cross_products = (
        known_sum((sample_weight * F.col(left) * F.col(right)).cast("decimal(38,6)"))
        for left in BASE_FORECASTS
        for right in (*BASE_FORECASTS, "actual")
    )
    size = len(BASE_FORECASTS)
    sums = np.array(training.agg(*cross_products).first(), dtype=float).reshape(
        size, size + 1
    )
    weights, *_ = np.linalg.lstsq(
        sums[:, :-1] + RIDGE_PENALTY * np.eye(size), sums[:, -1] + RIDGE_PENALTY / size
    )
    return dict(zip(BASE_FORECASTS, weights.tolist(), strict=True))


def electric_registration_forecast(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each district's electric car registrations for the last six months from prior data.

    The fitted weights are written to ``model``. ``errors`` holds the total absolute error of the
    forecast and of the seasonal naive baseline (the count for the same month a year earlier).
    """
    cube = read_table(spark, input_dir, "registration_cube")
    latest_month = CubeCalendar.of(cube).latest
    output = OutputFolder.for_job(spark, "electric_registration_forecast", output_dir)
    with output.new_edition() as edition:
        features = edition.write(
            "inputs", compute_base_forecasts(build_monthly_history(cube, latest_month))
        )
        is_holdout = F.col("age") < HORIZON_MONTHS
        weights = fit_ensemble_weights(features.filter(~is_holdout))
        prediction = sum(F.col(name) * weight for name, weight in weights.items())
        forecast = features.filter(is_holdout).select(
            "distrikt",
            F.add_months(latest_month, -F.col("age")).alias("period"),
            "actual",
            "baseline",
            F.greatest(prediction, F.lit(0.0)).alias("predicted"),
        )
        model = spark.range(1).select(
            *(F.lit(w).alias(name) for name, w in weights.items())
        )
        errors = forecast.agg(
            F.sum(F.abs(F.col("predicted") - F.col("actual"))).alias("model_error"),
            F.sum(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_error"),
        )
        written_tables = edition.write_all(
            {"forecast": forecast, "model": model, "errors": errors}
        )
    return written_tables["forecast"]
