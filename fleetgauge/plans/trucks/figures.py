"""Truck metrics by fuel, weight class and body type.

A truck can have several body types, so counts are never summed across them: totals come from each
sheet's ``TOTAL`` column. Functions that take ``counts`` and ``keys`` aggregate either per sender
(``["sender_id"]``) or nationally (no keys).
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import change_direction, percent
from fleetgauge.functions.text import humanize_label
from fleetgauge.operators.aggregates import (
    known_sum,
    subset_percentage,
    sum_where,
    max_where,
)
from fleetgauge.operators.combine import splice_at_cutover
from fleetgauge.operators.pick import latest
from fleetgauge.operators.series import ytd_change
from fleetgauge.operators.shares import (
    annual_with_latest,
    explode_segments,
    share_of_total,
)
from fleetgauge.operators.targets import actual_vs_forecast
from fleetgauge.plans.deliveries.catalog import HEAVY, LIGHT, REGISTRATIONS, STOCK
from fleetgauge.plans.deliveries.registers import Registers
from fleetgauge.plans.headlines import (
    compute_electric_headlines,
    compute_electric_stock_headlines,
)
from fleetgauge.plans.projections.figures import (
    PROJECTED_TRUCKS,
    get_projected_electric_stock,
)
from fleetgauge.plans.vocabulary import FIRST_REPORT_YEAR, SHEET_TOTAL, is_electric
from fleetgauge.sources.folders import checkpoint_to_shared_folder
from fleetgauge.sources.tables import read_table

ALL_BODY_TYPES, ALL_WEIGHTS = "TOTAL", "all"

# Body types reported as separate segments.
FEATURED_BODY_TYPES = (
    "RENOVATIONSAGGREGAT",
    "KOELEANLAEG",
    "LUKKET_KASSE",
    "LAESSEBAGSMAEK",
    "TANK",
    "LAESSEKRAN",
)

# From this date on, stock is delivered as separate light and heavy files instead of a single file.
METHOD_CUTOVER = date(2024, 10, 31)


def _has_weight() -> Column:
    return F.col("weight").isin(LIGHT, HEAVY)


def _is_all_body_types() -> Column:
    return F.col("body_type") == ALL_BODY_TYPES


def _filter_fuel_details(counts: DataFrame, *file_kinds: str) -> DataFrame:
    """Filter to light and heavy files of the given kinds, excluding total rows."""
    is_detail = F.col("fuel") != SHEET_TOTAL
    return counts.filter(
        F.col("file_kind").isin(*file_kinds) & _has_weight() & is_detail
    )


def _with_segments(counts: DataFrame) -> DataFrame:
    body_type = F.col("body_type")
    segments = [
        F.when(_is_all_body_types(), ALL_WEIGHTS),
        F.when(_is_all_body_types(), F.col("weight")),
        F.when(body_type.isin(*FEATURED_BODY_TYPES), body_type),
    ]
    return explode_segments(counts, segments)


def new_truck_mix(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute registrations and fuel shares per segment, by year and for the latest delivery."""
    registrations = _filter_fuel_details(counts, REGISTRATIONS).withColumnRenamed(
        "date_from", "period"
    )
    totals = annual_with_latest(
        _with_segments(registrations),
        [*keys, "segment", "fuel"],
        ["vehicles"],
        latest(registrations, "period"),
    )
    group_keys = [*keys, "segment", "kind", "period"]
    share = share_of_total("vehicles", group_keys, digits=1)
    return totals.select(*group_keys, "fuel", "vehicles", share.alias("share"))


def truck_stock_mix(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute truck stock and fuel shares per segment for each December and the latest date."""
    stock = _filter_fuel_details(counts, STOCK).withColumnRenamed("as_of", "period")
    is_report_period = (F.month("period") == 12) | (
        F.col("period") == latest(stock, "period")
    )
    group_keys = [*keys, "segment", "period"]
    share = F.when(
        F.col("segment").isin(*FEATURED_BODY_TYPES),
        share_of_total("vehicles", group_keys, digits=1),
    ).otherwise(share_of_total("vehicles", group_keys))
    return (
        _with_segments(stock.filter(is_report_period))
        .groupBy(*group_keys, "fuel")
        .agg(F.sum("vehicles").alias("vehicles"))
        .withColumn("share", share)
    )


def continuous_stock(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate stock per date, using files from the delivery method in effect on that date."""
    stock = counts.filter(F.col("file_kind") == STOCK)
    return (
        splice_at_cutover(stock, _has_weight(), "as_of", METHOD_CUTOVER)
        .groupBy(*keys, "as_of", "body_type", "fuel", "method")
        .agg(F.sum("vehicles").alias("vehicles"))
    )


def truck_change_since_december(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each year's year-to-date change through the month of the latest month-end stock."""
    history = continuous_stock(counts, keys).withColumnRenamed("as_of", "period")
    month_ends = history.filter(
        _is_all_body_types() & (F.col("period") == F.last_day("period"))
    )
    latest_month = F.month(latest(month_ends, "period"))
    return (
        ytd_change(month_ends, [*keys, "fuel"], "vehicles", latest_month)
        .filter(F.year("period") >= FIRST_REPORT_YEAR)
        .select(*keys, "period", "fuel", "vehicles", "net_change")
        .withColumn("direction", change_direction("net_change"))
    )


def electric_trucks_vs_forecast(counts: DataFrame, forecast: DataFrame) -> DataFrame:
    """Compare national electric truck stock to a yearly forecast, with signed and absolute gaps."""
    # Keep dates with no electric trucks at this stage, since one may be the latest period.
    national_stock = checkpoint_to_shared_folder(
        counts.filter(
            (F.col("file_kind") == STOCK) & _has_weight() & _is_all_body_types()
        )
        .groupBy(F.col("as_of").alias("period"))
        .agg(sum_where("vehicles", is_electric()).alias("vehicles"))
    )
    comparison = actual_vs_forecast(
        national_stock.filter(F.isnotnull("vehicles")),
        forecast,
        keys=[],
        value="vehicles",
        latest_period=latest(national_stock, "period"),
        december_day=31,
    )
    is_latest = F.col("period") == latest(national_stock, "period")
    return comparison.withColumns({"abs_gap": F.abs("gap"), "is_latest": is_latest})


def new_electric_light_trucks(counts: DataFrame) -> DataFrame:
    """Sum national electric light truck registrations by each file's end year (``aar``)."""
    light_trucks = _filter_fuel_details(counts, REGISTRATIONS).filter(
        F.col("weight") == LIGHT
    )
    return (
        light_trucks.filter(_is_all_body_types() & is_electric())
        .groupBy(F.year("as_of").alias("aar"))
        .agg(F.sum("vehicles").alias("vehicles"))
    )


def truck_key_figures(counts: DataFrame) -> DataFrame:
    """Return one row of metrics per sender with stock data, based on its two latest snapshots."""
    details = _filter_fuel_details(counts, STOCK, REGISTRATIONS)
    daily_totals = (
        details.filter(_is_all_body_types())
        .groupBy("sender_id", "file_kind", "weight", "date_from", "fuel")
        .agg(F.sum("vehicles").alias("vehicles"))
    )
    date_from = F.col("date_from")
    is_stock = F.col("file_kind") == STOCK
    # Window partitions stay small: aggregation leaves a few rows per date regardless of file count.
    sender_window = Window.partitionBy("sender_id")
    previous_as_of = max_where(date_from, is_stock & (date_from < F.col("as_of")))
    with_snapshot_dates = (
        daily_totals.withColumn(
            "as_of", max_where(date_from, is_stock).over(sender_window)
        )
        .withColumn("previous_as_of", previous_as_of.over(sender_window))
        .filter(F.isnotnull("as_of"))
    )
    latest_stock, prev_stock = (
        F.when(is_stock & (date_from == F.col(snapshot_col)), F.col("vehicles"))
        for snapshot_col in ("as_of", "previous_as_of")
    )
    new_this_year, new_last_year = (
        F.when(
            ~is_stock & (F.year(date_from) == F.year("as_of") - years_ago),
            F.col("vehicles"),
        )
        for years_ago in (0, 1)
    )
    electric_change = known_sum(latest_stock, is_electric()) - known_sum(
        prev_stock, is_electric()
    )
    return with_snapshot_dates.groupBy("sender_id", "as_of", "previous_as_of").agg(
        F.sum(latest_stock).alias("stock"),
        known_sum(latest_stock, is_electric()).alias("electric"),
        subset_percentage(latest_stock, is_electric()).alias("electric_share"),
        subset_percentage(latest_stock, F.col("weight") == LIGHT).alias("light_share"),
        F.when(F.isnotnull("previous_as_of"), electric_change).alias("electric_change"),
        known_sum(new_this_year).alias("new_total"),
        known_sum(new_this_year, is_electric()).alias("new_electric"),
        known_sum(new_last_year, is_electric()).alias("new_electric_last_year"),
    )


def _with_weight_segments(counts: DataFrame) -> DataFrame:
    details = counts.filter(_is_all_body_types() & (F.col("fuel") != SHEET_TOTAL))
    return explode_segments(
        details, [F.lit(ALL_WEIGHTS), F.when(_has_weight(), F.col("weight"))]
    )


def new_truck_headlines(counts: DataFrame) -> DataFrame:
    """Compute national registrations, overall and by weight class, for the headline periods."""
    registrations = _filter_fuel_details(counts, REGISTRATIONS).withColumnRenamed(
        "date_from", "period"
    )
    return compute_electric_headlines(
        _with_weight_segments(registrations), ["segment"], FIRST_REPORT_YEAR
    )


def truck_stock_headlines(counts: DataFrame) -> DataFrame:
    """Compute national stock, overall and by weight class, at each headline year's last snapshot.

    ``share_of_electric`` is a weight class's percentage of all electric trucks on that date.
    """
    stock = counts.filter(F.col("file_kind") == STOCK)
    stock = _with_weight_segments(
        splice_at_cutover(stock, _has_weight(), "as_of", METHOD_CUTOVER)
    )
    year_end = F.max("as_of").over(Window.partitionBy(F.year("as_of")))
    year_end_stock = stock.withColumn("year_end", year_end).filter(
        F.col("as_of") == F.col("year_end")
    )
    total_electric = max_where("electric", F.col("segment") == ALL_WEIGHTS)
    share = percent(
        "electric", total_electric.over(Window.partitionBy("scope", "as_of")), digits=1
    )
    headlines = compute_electric_stock_headlines(
        year_end_stock, ["segment"], FIRST_REPORT_YEAR
    )
    return headlines.withColumn("share_of_electric", share)


def truck_registration_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return yearly and latest-month registrations and fuel shares per sender and segment."""
    return new_truck_mix(Registers.of(spark, input_dir).truck_counts(), ["sender_id"])


def truck_year_end_stock(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return stock and fuel shares per sender and segment for each December and the latest date."""
    return truck_stock_mix(Registers.of(spark, input_dir).truck_counts(), ["sender_id"])


def truck_stock_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a continuous stock series across the cutover from single to light and heavy files."""
    return continuous_stock(
        Registers.of(spark, input_dir).truck_counts(), ["sender_id"]
    )


def truck_ytd_change(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the year-to-date stock change per sender, with the same period of prior years."""
    return truck_change_since_december(
        Registers.of(spark, input_dir).truck_counts(), ["sender_id"]
    )


def truck_vs_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare national electric stock (last December and latest) to the next two forecasts."""
    projections = read_table(spark, input_dir, "projections")
    forecast = get_projected_electric_stock(projections, PROJECTED_TRUCKS)
    comparison = electric_trucks_vs_forecast(
        Registers.of(spark, input_dir).truck_counts(), forecast
    )
    return comparison.drop("is_latest")


def truck_headlines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each sender's latest stock, change since the previous snapshot, and registrations."""
    return truck_key_figures(Registers.of(spark, input_dir).truck_counts())


def truck_body_type_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return national truck registrations by year and body type, ranked by electric count."""
    registrations = _filter_fuel_details(
        Registers.of(spark, input_dir).truck_counts(), REGISTRATIONS
    )
    # The window runs over national totals, so each partition has one row per body type.
    rank_window = Window.partitionBy("aar").orderBy(F.desc("electric"), "body_type")
    return (
        registrations.filter(~_is_all_body_types())
        .groupBy(F.year("date_from").alias("aar"), "body_type")
        .agg(
            humanize_label("body_type").alias("body_label"),
            F.sum("vehicles").alias("vehicles"),
            known_sum("vehicles", is_electric()).alias("electric"),
        )
        .withColumn("place", F.row_number().over(rank_window))
    )
