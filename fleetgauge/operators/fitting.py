"""Fit a small model to each of many monthly series.

Inputs have one row per key and month, so the number of months bounds the size of a collected
series. Each task receives thousands of series per batch and solves them together with vectorised
operations, so a fit needs one shuffle regardless of the number of iterations.
"""

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.periods import month_index
from fleetgauge.operators import solvers

# Pickle the solvers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(solvers)


def _collect_points(*columns: Column | str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*columns))).alias("points")


def fit_exponential(
    df: DataFrame, keys: Sequence[str], x: Column, value_col: str
) -> DataFrame:
    """Fit ``base * factor ** x`` to the positive values by log-linear least squares."""
    log_value = F.ln(value_col)
    return (
        df.where(F.col(value_col) > 0)
        .groupBy(*keys)
        .agg(
            F.count("*").cast("int").alias("months"),
            F.exp(F.regr_intercept(log_value, x)).alias("base"),
            F.exp(F.regr_slope(log_value, x)).alias("factor"),
        )
    )


def fit_logistic(
    df: DataFrame, keys: Sequence[str], x: Column, successes_col: str, failures_col: str
) -> DataFrame:
    """Fit a logistic regression per series and return its ``intercept`` and ``slope``.

    Only series with at least two months that have both successes and failures are fitted; for the
    others the likelihood may have no maximum.
    """
    mixed_months = F.count_if((F.col(successes_col) > 0) & (F.col(failures_col) > 0))
    series = df.groupBy(*keys).agg(
        _collect_points(x.alias("x"), successes_col, failures_col),
        mixed_months.alias("mixed"),
    )
    solver_udf = F.pandas_udf(solvers.logistic_lines, "intercept double, slope double")
    fitted = series.where(F.col("mixed") >= 2).select(
        *keys,
        F.size("points").alias("months"),
        solver_udf(
            "points.x", f"points.{successes_col}", f"points.{failures_col}"
        ).alias("line"),
    )
    return fitted.select(*keys, "months", "line.*")


def logistic_curve(x: Column) -> Column:
    """Return the proportion predicted at ``x`` by the coefficients from :func:`fit_logistic`."""
    return 1 / (1 + F.exp(-F.col("intercept") - F.col("slope") * x))


def fit_seasonality(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Decompose positive monthly values into a seasonal ``factor`` and a yearly ``level``.

    Only series with at least one complete year are kept, which makes the solution unique.
    """
    year_window = Window.partitionBy(*keys, F.year("period"))
    series = (
        df.withColumn("_complete", F.count("*").over(year_window) == 12)
        .groupBy(*keys)
        .agg(
            _collect_points(month_index("period").alias("index"), "period", value_col),
            F.bool_or("_complete").alias("_complete"),
        )
        .where("_complete")
    )
    solver_udf = F.pandas_udf(solvers.seasonal_factors, "array<double>")
    factors = solver_udf("points.index", f"points.{value_col}")
    return (
        series.withColumn("factors", factors)
        .select(*keys, "factors", F.inline("points"))
        .select(
            *keys,
            "period",
            value_col,
            F.element_at("factors", F.month("period")).alias("factor"),
        )
        .withColumn(
            "level",
            F.sum(value_col).over(year_window) / F.sum("factor").over(year_window),
        )
    )
