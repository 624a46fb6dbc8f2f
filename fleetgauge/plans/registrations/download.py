"""Export the registration figure as delimited text for Danish-locale spreadsheets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.categories import label_to_ordinal
from fleetgauge.functions.numbers import format_local_number
from fleetgauge.operators.combine import decode_labels
from fleetgauge.operators.shares import LATEST_BUCKET
from fleetgauge.plans import vocabulary as words
from fleetgauge.plans.cubes.cells import (
    CubeCalendar,
    filter_from_month,
    aggregate_counts,
)
from fleetgauge.plans.registrations.mix import MUNICIPAL_MARKET_KEY, compute_fuel_mix
from fleetgauge.sources.delimited import SEMICOLON
from fleetgauge.sources.editions import OutputFolder
from fleetgauge.sources.tables import read_table

# Fuel order in the chart legend.
LEGEND_ORDER = (
    words.OTHER_FUELS,
    words.PETROL,
    words.DIESEL,
    words.PLUG_IN_HYBRID,
    words.ELECTRIC,
)


def registration_download_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the recent registration mix as semicolon-delimited text with Danish number formats.

    ``nr`` is the row number within a chart: years, then the latest month, fuels in legend order.
    """
    cube = read_table(spark, input_dir, "registration_cube")
    codebook = read_table(spark, input_dir, "codebook")
    calendar = CubeCalendar.of(cube)
    recent = filter_from_month(cube, calendar.year - words.RECENT_YEARS + 1)
    counts = aggregate_counts(recent, [*MUNICIPAL_MARKET_KEY, "driv"])
    mix = compute_fuel_mix(counts, codebook, MUNICIPAL_MARKET_KEY, calendar.latest)
    chart_window = Window.partitionBy(*MUNICIPAL_MARKET_KEY).orderBy(
        F.col("kind") == LATEST_BUCKET, "period", label_to_ordinal("fuel", LEGEND_ORDER)
    )
    lines = decode_labels(mix, codebook, {"omraade": "kommune"}).select(
        *MUNICIPAL_MARKET_KEY,
        F.row_number().over(chart_window).alias("nr"),
        "kommune",
        F.col("label").alias("periode"),
        F.col("fuel").alias("drivmiddel"),
        format_local_number("vehicles").alias("antal"),
        format_local_number("share", digits=1).alias("andel"),
    )
    output = OutputFolder.for_job(spark, "registration_download_table", output_dir)
    with output.new_edition() as edition:
        return edition.write_text(
            "registrations", lines, SEMICOLON, [*MUNICIPAL_MARKET_KEY, "nr"]
        )
