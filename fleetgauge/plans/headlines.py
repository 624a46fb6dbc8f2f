"""Headline vehicle KPIs, computed from the workbooks and quoted in the report text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import percent
from fleetgauge.operators.aggregates import aggregate_to_rows, headline_kpis, known_sum
from fleetgauge.operators.pick import latest
from fleetgauge.plans.vocabulary import is_electric


def compute_electric_headlines(
    counts: DataFrame, keys: Sequence[str], base_year: int
) -> DataFrame:
    """Sum total and electric ``vehicles`` for this year, last year, base year and latest period.

    ``counts`` is a flow measure, so a period with no rows counts as 0. It is scanned twice.
    """
    year = F.year("period")
    vehicles = F.col("vehicles")
    totals = headline_kpis(
        counts.withColumn("latest", latest(counts, "period")),
        keys,
        scopes={
            "this_year": year == F.year("latest"),
            "last_year": year == F.year("latest") - 1,
            "base_year": year == base_year,
            "latest_period": F.col("period") == F.col("latest"),
        },
        measures={"total": vehicles, "electric": F.when(is_electric(), vehicles)},
    )
    return totals.withColumn("electric_share", percent("electric", "total", digits=1))


def compute_electric_stock_headlines(
    stock: DataFrame, keys: Sequence[str], base_year: int
) -> DataFrame:
    """Compute total and electric stock, with its ``as_of`` date, for the four headline scopes.

    ``stock`` holds one snapshot per key and year, whose rows may have different dates. A year
    without a snapshot is unknown and yields null. The latest period is each key's most recent
    snapshot, regardless of its age. ``stock`` is scanned twice.
    """
    snapshot_aggs = {
        "as_of": F.max("as_of"),
        "total": F.sum("vehicles"),
        "electric": known_sum("vehicles", is_electric()),
    }
    yearly = stock.groupBy(*keys, F.year("as_of").alias("aar")).agg(
        *(expr.alias(name) for name, expr in snapshot_aggs.items())
    )
    year, this_year = F.col("aar"), F.col("this_year")
    scopes = {
        "this_year": F.when(year == this_year, year),
        "last_year": F.when(year == this_year - 1, year),
        "base_year": F.when(year == base_year, year),
        "latest_period": year,
    }
    rows = [
        {
            "scope": F.lit(scope),
            **{name: F.max_by(name, scope_year) for name in snapshot_aggs},
        }
        for scope, scope_year in scopes.items()
    ]
    totals = aggregate_to_rows(
        yearly.withColumn("this_year", latest(yearly, "aar")), keys, rows
    )
    return totals.withColumn("electric_share", percent("electric", "total", digits=1))
