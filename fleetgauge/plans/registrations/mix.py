"""New registrations by fuel, per year, per quarter and for the latest month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import percent
from fleetgauge.functions.periods import quarter_is_complete
from fleetgauge.operators.aggregates import headline_kpis, known_sum, strict_sum
from fleetgauge.operators.shares import annual_with_latest, bucket_label, share_of_total
from fleetgauge.operators.yearfold import unpack_years
from fleetgauge.plans.cubes.cells import (
    CubeCalendar,
    pivot_cells_by_year,
    aggregate_counts,
    with_fuel_group,
)
from fleetgauge.plans.vocabulary import BASE_YEAR, is_electric, is_fossil
from fleetgauge.sources.tables import read_table

MUNICIPAL_MARKET_KEY = ("omraade", "biltype", "brug")


def compute_fuel_mix(
    counts: DataFrame, codebook: DataFrame, keys: Sequence[str], latest_month: Column
) -> DataFrame:
    """Aggregate counts by ``driv`` into totals and fuel shares per year and for the latest month."""
    by_fuel = with_fuel_group(counts, codebook)
    buckets = annual_with_latest(by_fuel, [*keys, "fuel"], ["vehicles"], latest_month)
    label = bucket_label(latest_month)
    bucket_keys = [*keys, "kind", "period"]
    share = share_of_total("vehicles", bucket_keys, digits=1)
    return buckets.select(
        *bucket_keys, "fuel", label.alias("label"), "vehicles", share.alias("share")
    )


def registration_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return registrations and fuel shares per municipality, by year and for the latest month."""
    cube = read_table(spark, input_dir, "registration_cube")
    codebook = read_table(spark, input_dir, "codebook")
    counts = aggregate_counts(cube, [*MUNICIPAL_MARKET_KEY, "driv"])
    return compute_fuel_mix(
        counts, codebook, MUNICIPAL_MARKET_KEY, CubeCalendar.of(cube).latest
    )


def registration_headlines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return total, electric and fossil registrations per municipality and headline period.

    The report text quotes four periods: this year, last year, the base year and the latest month.
    """
    cube = read_table(spark, input_dir, "registration_cube")
    calendar = CubeCalendar.of(cube)
    counts = aggregate_counts(cube, [*MUNICIPAL_MARKET_KEY, "driv"])
    year = F.year("period")
    vehicles = F.col("vehicles")
    totals = headline_kpis(
        with_fuel_group(counts, read_table(spark, input_dir, "codebook")),
        MUNICIPAL_MARKET_KEY,
        scopes={
            "this_year": year == calendar.year,
            "last_year": year == calendar.year - 1,
            "base_year": year == BASE_YEAR,
            "latest_month": F.col("period") == calendar.latest,
        },
        measures={
            "total": vehicles,
            "electric": F.when(is_electric(), vehicles),
            "fossil": F.when(is_fossil(), vehicles),
        },
    )
    return totals.withColumns(
        {
            f"{measure}_share": percent(measure, "total", digits=1)
            for measure in ("electric", "fossil")
        }
    )


def registration_quarter_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up registrations by quarter and municipality, under both rules for suppressed counts.

    ``known_sum`` ignores suppressed counts; ``strict_sum`` is null if any count is suppressed.
    """
    cube = read_table(spark, input_dir, "registration_cube")
    cells = unpack_years(
        pivot_cells_by_year(cube, "omraade", keep_suppressed=True), "vehicles"
    )
    data_end = F.last_day(CubeCalendar.of(cube, keep_suppressed=True).latest)
    return (
        cells.groupBy(
            *MUNICIPAL_MARKET_KEY, "driv", F.trunc("period", "quarter").alias("period")
        )
        .agg(
            F.min("period").alias("first_month"),
            known_sum("vehicles").alias("known_sum"),
            strict_sum("vehicles").alias("strict_sum"),
            F.count_if(F.isnull("vehicles")).alias("suppressed"),
        )
        .withColumn("finished", quarter_is_complete("period", data_end))
    )
