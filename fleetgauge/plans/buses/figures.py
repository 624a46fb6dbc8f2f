"""Bus metrics by fuel and usage, per sender or at national level when ``keys`` is empty."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.periods import quarter_label, snapshot_label, year_label
from fleetgauge.operators.combine import union_with_source
from fleetgauge.operators.pick import latest
from fleetgauge.operators.shares import (
    YEAR_BUCKET,
    annual_with_latest,
    explode_segments,
    share_of_total,
)
from fleetgauge.plans.deliveries.registers import Registers
from fleetgauge.plans.headlines import (
    compute_electric_headlines,
    compute_electric_stock_headlines,
)
from fleetgauge.sources.folders import checkpoint_to_shared_folder

ALL_USAGES, USAGE_PREFIX = "all", "use:"

# Special-purpose buses are excluded from all metrics.
SPECIAL_USAGE = "Særlig anvendelse"

# Usages whose registrations are included in the total but not reported as separate segments.
MINOR_USAGES = (
    "Brandsluknings-/redningskørsel",
    "Privat buskørsel",
    "Privat personkørsel",
)

# Usages whose stock is reported as a separate segment.
MAIN_USAGES = ("Buskørsel", "Rutekørsel", "Kun godkendt til rutekørsel")

# Baseline years for the headline comparisons.
REGISTRATION_BASE_YEAR = 2021
STOCK_BASE_YEAR = 2020


def _exclude_special_usage(buses_df: DataFrame) -> DataFrame:
    return buses_df.filter(F.col("anvendelse") != SPECIAL_USAGE)


def _filter_ordinary_registrations(registrations: DataFrame) -> DataFrame:
    return _exclude_special_usage(registrations).filter(F.col("vehicles") > 0)


def _explode_usage_segments(buses_df: DataFrame, has_own_segment: Column) -> DataFrame:
    usage_segment = F.when(has_own_segment, F.concat(F.lit(USAGE_PREFIX), "anvendelse"))
    return explode_segments(buses_df, [F.lit(ALL_USAGES), usage_segment])


def new_bus_mix(registrations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return registrations and fuel shares per segment, by year and latest non-empty quarter."""
    ordinary_df = _filter_ordinary_registrations(registrations)
    totals_df = annual_with_latest(
        _explode_usage_segments(ordinary_df, ~F.col("anvendelse").isin(*MINOR_USAGES)),
        [*keys, "segment", "fuel"],
        ["vehicles"],
        latest(ordinary_df, "period"),
    )
    bucket_keys = [*keys, "segment", "kind", "period"]
    label = F.when(F.col("kind") == YEAR_BUCKET, year_label("period")).otherwise(
        quarter_label("period")
    )
    share = F.when(
        F.col("segment") == ALL_USAGES,
        share_of_total("vehicles", bucket_keys, digits=1),
    ).otherwise(share_of_total("vehicles", bucket_keys))
    return totals_df.select(
        *bucket_keys, "fuel", label.alias("label"), "vehicles", share.alias("share")
    )


def bus_stock_mix(stock: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return bus counts and fuel shares per segment and year, labelled by snapshot date."""
    snapshot_keys = [*keys, "segment", "period"]
    return (
        _explode_usage_segments(
            _exclude_special_usage(stock), F.col("anvendelse").isin(*MAIN_USAGES)
        )
        .withColumn("period", F.trunc("as_of", "year"))
        .groupBy(*snapshot_keys, "fuel")
        .agg(
            snapshot_label(F.max("as_of")).alias("label"),
            F.sum("vehicles").alias("vehicles"),
        )
        .withColumn("share", share_of_total("vehicles", snapshot_keys))
    )


def new_bus_headlines(registrations: DataFrame) -> DataFrame:
    """Return registrations per sender for the current, prior and base year and latest quarter."""
    return compute_electric_headlines(
        _filter_ordinary_registrations(registrations),
        ["sender_id"],
        REGISTRATION_BASE_YEAR,
    )


def bus_stock_headlines(stock: DataFrame) -> DataFrame:
    """Return each sender's stock for the current, prior and base year and its latest snapshot."""
    return compute_electric_stock_headlines(
        _exclude_special_usage(stock), ["sender_id"], STOCK_BASE_YEAR
    )


def bus_registration_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return registrations and fuel shares per sender and usage, by year and latest quarter."""
    registers = Registers.of(spark, input_dir)
    return new_bus_mix(
        checkpoint_to_shared_folder(registers.bus_registrations()), ["sender_id"]
    )


def bus_year_end_stock(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return bus stock and fuel shares per sender and main usage at each year's last snapshot."""
    return bus_stock_mix(Registers.of(spark, input_dir).bus_stock(), ["sender_id"])


def bus_headlines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return total and electric bus registrations and stock per sender for the headline periods."""
    registers = Registers.of(spark, input_dir)
    headlines_by_measure = {
        "registrations": new_bus_headlines(
            checkpoint_to_shared_folder(registers.bus_registrations())
        ),
        "stock": bus_stock_headlines(
            checkpoint_to_shared_folder(registers.bus_stock())
        ),
    }
    return union_with_source(headlines_by_measure, "measure").select(
        "measure", *headlines_by_measure["stock"].columns
    )
