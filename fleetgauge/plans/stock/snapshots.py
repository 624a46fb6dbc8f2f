"""Vehicle stock snapshots for each year end, the base year and the latest month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import change_direction, format_local_number, percent
from fleetgauge.functions.periods import (
    previous_december,
    month_label,
    month_start,
    snapshot_label,
)
from fleetgauge.operators.aggregates import subset_percentage, sum_where, max_where
from fleetgauge.operators.combine import decode_labels
from fleetgauge.operators.shares import share_of_total
from fleetgauge.plans import vocabulary as words
from fleetgauge.plans.cubes.cells import (
    CubeCalendar,
    drop_fuel_total,
    electric_cars,
    read_stock,
    slice_cube,
    get_snapshot_cells,
    with_fuel_group,
)
from fleetgauge.sources.tables import read_table


def year_end_mix(
    counts: DataFrame, codebook: DataFrame, keys: Sequence[str], calendar: CubeCalendar
) -> DataFrame:
    """Compute vehicle counts and fuel shares for the cube's last available month of each year."""
    snapshot_keys = [*keys, "period"]
    year_end_counts = counts.filter(
        F.col("period").isin(*calendar.year_ends_from(words.BASE_YEAR))
    )
    return (
        with_fuel_group(year_end_counts, codebook)
        .groupBy(*snapshot_keys, "fuel")
        .agg(
            snapshot_label("period").alias("label"), F.sum("vehicles").alias("vehicles")
        )
        .withColumn("share", share_of_total("vehicles", snapshot_keys))
    )


def year_end_stock(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one stock snapshot per year and municipality, with fuel shares."""
    cube, calendar = read_stock(spark, input_dir)
    cells = get_snapshot_cells(
        cube, calendar.year_ends_from(words.BASE_YEAR), "omraade"
    )
    codebook = read_table(spark, input_dir, "codebook")
    return year_end_mix(cells, codebook, ["omraade", "biltype", "brug"], calendar)


def van_stock_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the electric and fossil shares of year-end van stock by municipality and usage.

    ``usage_share`` is each usage's percentage of the all-uses total supplied by the source.
    """
    cube, calendar = read_stock(spark, input_dir)
    year_ends = calendar.year_ends_from(words.BASE_YEAR)
    vans = slice_cube(cube, biltype=words.VANS, brug=words.USAGES)
    cells = get_snapshot_cells(vans, year_ends, "omraade")
    all_uses_total = max_where("vehicles", F.col("brug") == words.ALL_USES)
    window = Window.partitionBy("omraade", "period")
    return (
        with_fuel_group(cells, read_table(spark, input_dir, "codebook"))
        .groupBy("omraade", "period", "brug")
        .agg(
            F.sum("vehicles").alias("vehicles"),
            subset_percentage("vehicles", words.is_electric(), digits=1).alias(
                "electric_share"
            ),
            subset_percentage("vehicles", words.is_fossil(), digits=1).alias(
                "fossil_share"
            ),
        )
        .withColumn(
            "usage_share", percent("vehicles", all_uses_total.over(window), digits=1)
        )
    )


def stock_growth_since_base(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each district's stock growth since the base year's end, and its electric share."""
    cube, calendar = read_stock(spark, input_dir)
    base = month_start(F.lit(words.BASE_YEAR), F.lit(12))
    latest = calendar.latest
    base_stock, latest_stock = (
        F.when(F.col("period") == month, F.col("vehicles")) for month in (base, latest)
    )
    growth = F.sum(latest_stock) - F.sum(base_stock)
    return (
        get_snapshot_cells(drop_fuel_total(cube), [base, latest])
        .groupBy("distrikt", "biltype", "brug")
        .agg(
            F.sum(base_stock).alias("base_vehicles"),
            F.sum(latest_stock).alias("latest_vehicles"),
            growth.alias("growth"),
            percent(growth, F.sum(base_stock), digits=2).alias("growth_pct"),
            subset_percentage(latest_stock, words.is_electric_code(), digits=1).alias(
                "electric_share"
            ),
        )
    )


def headline_figures_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each municipality's electric car stock and change since December as Danish text."""
    cube, calendar = read_stock(spark, input_dir)
    latest = calendar.latest
    months = {"now": latest, "december": previous_december(latest)}
    stock = (
        get_snapshot_cells(electric_cars(cube), list(months.values()), "omraade")
        .groupBy("omraade")
        .agg(
            *(
                sum_where("vehicles", F.col("period") == m).alias(n)
                for n, m in months.items()
            )
        )
        .dropna()
    )
    labeled = decode_labels(
        stock, read_table(spark, input_dir, "codebook"), {"omraade": "name"}
    )
    change = F.col("now") - F.col("december")
    change_pct = format_local_number(
        F.abs(percent(change, "december", digits=1)), digits=1
    )
    return labeled.select(
        "omraade",
        F.concat(
            F.nvl("name", "omraade"), F.lit(", ultimo "), month_label(latest)
        ).alias("heading"),
        format_local_number("now").alias("stock_text"),
        change_direction(change).alias("direction"),
        format_local_number(F.abs(change)).alias("change_text"),
        F.concat(change_pct, F.lit(" pct.")).alias("pct_text"),
    )
