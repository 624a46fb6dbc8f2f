"""Charging outlet metrics: growth, capacity mix and electric cars per outlet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import parse_count
from fleetgauge.functions.periods import previous_december, month_label
from fleetgauge.operators.aggregates import average_growth, max_where
from fleetgauge.operators.combine import ratio_join
from fleetgauge.operators.pick import latest, period_of_extreme, trailing_periods
from fleetgauge.operators.series import MonthlySeries
from fleetgauge.operators.shares import explode_segments, share_of_total
from fleetgauge.plans.chargers.exports import UNKNOWN, drop_supplement_overlap
from fleetgauge.plans.chargers.totals import read_exports
from fleetgauge.plans.cubes.cells import (
    get_cube_cells,
    electric_cars,
    filter_from_month,
)
from fleetgauge.plans.vocabulary import FIRST_REPORT_YEAR
from fleetgauge.sources.tables import read_table

ALL_CLASSES = "I alt"

# An HLL sketch with 2**14 registers estimates distinct sites with a standard error below 1%.
SKETCH_SIZE_LOG2 = 14


def monthly_outlets(outlets_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``outlets`` by ``keys`` and month, from ``FIRST_REPORT_YEAR`` onwards."""
    reported_df = outlets_df.filter(F.year("period") >= FIRST_REPORT_YEAR)
    return reported_df.groupBy(*keys, "period").agg(F.sum("outlets").alias("outlets"))


def compute_capacity_mix(outlets_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return outlets per month and power class, with shares and 1- and 12-month changes."""
    series = MonthlySeries([*keys, "power_class"])
    return (
        monthly_outlets(outlets_df, [*keys, "power_class"])
        .select(*keys, "period", "power_class", "outlets")
        .withColumn("share", share_of_total("outlets", [*keys, "period"]))
        .withColumns(
            {
                "change_1": series.period_diff("outlets", 1),
                "change_12": series.period_diff("outlets", 12),
                "pct_1": series.pct_change("outlets", 1),
                "pct_12": series.pct_change("outlets", 12),
                "share_12": series.earlier("share", 12),
            }
        )
    )


def charger_capacity_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return outlets per municipality, month and power class, with their shares and changes."""
    return compute_capacity_mix(
        drop_supplement_overlap(read_exports(spark, input_dir)), ["omraade"]
    )


def charger_headlines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest month's national outlet counts and changes, per power class and in total.

    See :func:`charger_average_growth` for the two measures of this year's monthly growth.
    """
    outlets_df = drop_supplement_overlap(read_exports(spark, input_dir))
    # Put the total in a separate segment so that it does not affect the per-class shares.
    segmented_df = explode_segments(
        monthly_outlets(outlets_df, ["power_class"]), [F.lit("all"), F.lit("classes")]
    )
    class_label = F.when(F.col("segment") == "all", ALL_CLASSES).otherwise(
        F.col("power_class")
    )
    history_df = compute_capacity_mix(
        segmented_df.withColumn("power_class", class_label), ["segment"]
    )
    year_window = Window.partitionBy("segment", "power_class").orderBy(F.year("period"))
    prev_december_outlets = max_where("outlets", F.month("period") == 12).over(
        year_window.rangeBetween(-1, -1)
    )
    current_year_window = year_window.rangeBetween(0, 0)
    outlet_range = F.max("outlets").over(current_year_window) - F.min("outlets").over(
        current_year_window
    )
    history_df = history_df.withColumns(
        {
            "range_growth": outlet_range / F.count("outlets").over(current_year_window),
            "growth_since_december": (F.col("outlets") - prev_december_outlets)
            / F.month("period"),
        }
    )
    latest_df = trailing_periods(history_df, ["segment"], "period", 1).drop(
        "segment", "recency"
    )
    return latest_df.withColumn("label", month_label("period"))


def cars_per_outlet(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return electric cars per public charging outlet, by district and month."""
    cube_df = filter_from_month(
        read_table(spark, input_dir, "stock_cube"), FIRST_REPORT_YEAR
    )
    cars_df = get_cube_cells(electric_cars(cube_df)).withColumnRenamed(
        "vehicles", "electric_cars"
    )
    outlets_df = monthly_outlets(
        drop_supplement_overlap(read_exports(spark, input_dir)), ["distrikt"]
    )
    return ratio_join(
        cars_df, outlets_df, ["distrikt", "period"], "cars_per_outlet", digits=2
    )


def cars_per_outlet_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each district's first, peak and latest ratio of electric cars to outlets."""
    ratio_col = "cars_per_outlet"
    return (
        cars_per_outlet(spark, input_dir)
        .filter(F.isnotnull(ratio_col))
        .groupBy("distrikt")
        .agg(
            F.count("*").cast("int").alias("months"),
            F.min("period").alias("first_period"),
            F.min_by(ratio_col, "period").alias("first_ratio"),
            period_of_extreme("period", ratio_col).alias("peak_period"),
            F.max(ratio_col).alias("peak_ratio"),
            F.max("period").alias("last_period"),
            F.max_by(ratio_col, "period").alias("last_ratio"),
        )
    )


def charger_average_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return two measures of each district's average monthly outlet growth this year.

    ``range_growth`` divides the year's range (max - min) by the number of observed months, and
    ``growth_since_december`` divides the change since December by the number of elapsed months.
    """
    exports_df = read_exports(spark, input_dir)
    # Dropping the overlap never removes the latest month, so take it from the unfiltered exports.
    outlets_df = drop_supplement_overlap(exports_df).withColumn(
        "latest", latest(exports_df, "period")
    )
    period = F.col("period")
    prev_december = previous_december("latest")
    totals_df = (
        outlets_df.filter(period >= prev_december)
        .groupBy("distrikt", "period", "latest")
        .agg(F.sum("outlets").alias("outlets"))
    )
    current_year_outlets = F.when(period > prev_december, F.col("outlets"))
    latest_outlets = max_where("outlets", period == F.col("latest"))
    change_since_december = latest_outlets - max_where(
        "outlets", period == prev_december
    )
    return (
        totals_df.groupBy("distrikt")
        .agg(
            F.count(current_year_outlets).cast("int").alias("months"),
            average_growth(current_year_outlets).alias("range_growth"),
            latest_outlets.alias("latest_outlets"),
            (change_since_december / F.month(F.max("latest"))).alias(
                "growth_since_december"
            ),
        )
        .filter(F.col("months") > 0)
    )


def charger_site_estimates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct sites in service each year, per region and nationally.

    The national estimate merges the regional HLL sketches, so rows are read and hashed only once.
    """
    exports_df = read_table(spark, input_dir, "charger_outlets")
    region = F.concat(F.lit("region:"), F.coalesce("region_navn", F.lit(UNKNOWN)))
    region_sketches_df = (
        exports_df.filter(
            F.isnotnull("yearmonthshort") & (parse_count("sum_af_outlets") > 0)
        )
        .groupBy(region.alias("region"), F.year("yearmonthshort").alias("aar"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("site_id", SKETCH_SIZE_LOG2).alias("ids"),
        )
    )
    return (
        explode_segments(region_sketches_df, [F.lit("all"), F.col("region")])
        .groupBy(F.col("segment").alias("area"), "aar")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("sites"),
        )
    )
