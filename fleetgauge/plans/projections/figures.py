"""Figures from the current edition of the projection. Input rows are not deduplicated."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.categories import label_to_ordinal, rename_labels
from fleetgauge.functions.numbers import is_finite, percent, scale_unit, unit_label
from fleetgauge.functions.text import collapse_spaces
from fleetgauge.operators.aggregates import max_where
from fleetgauge.operators.pick import global_min, quarantine_rows
from fleetgauge.operators.shares import share_of_total
from fleetgauge.plans.vocabulary import ALL_FUELS, ELECTRIC
from fleetgauge.sources.tables import read_table

# A file name is the dataset name (stock, sales or emissions) followed by the edition suffix.
STOCK = "bestand"
SALES = "salg"
EMISSIONS = "udledninger"
CURRENT_EDITION_SUFFIX = "_kf25.csv"

# Vehicle type and total row labels, as they appear in the projection files.
PROJECTED_CARS = "Personbiler"
PROJECTED_VANS = "Varebiler"
PROJECTED_TRUCKS = "Lastbiler"
TOTAL = "Total"

# Fuels, sectors and emission sources in chart legend order.
LEGEND_ORDER = ("Øvrige", "Gas", "Diesel", "Benzin", "Brint", "Plug-in Hybrid", "El")
SECTOR_ORDER = (
    "Vejtransport",
    "Banetransport",
    "Luftfart",
    "Søfart",
    "Øvrige transport",
)
SOURCE_ORDER = (
    "Grænsehandel",
    "Personbiler",
    "Varebiler",
    "Lastbiler",
    "Busser",
    "Motorcykler",
    "Banetransport",
    "Indenrigs søfart",
    "Lufttransport, indenrigs",
    "Grønland & Færøerne",
    "Øvrige Transport",
)

# Maps the projection's fuel labels to the report's, where they differ.
SERIES_NAMES = {TOTAL: ALL_FUELS, "Øvrige": "Oevrige"}

# Matches both spellings that the files use to mark an emission source as undefined.
UNDEFINED_SOURCE_PATTERN = "defineret|definieret"

TONNES_PER_UNIT = 1_000_000


def is_valid_row() -> Column:
    return F.isnotnull("aar") & F.isnotnull("vaerdi") & is_finite("vaerdi")


def filter_current_edition(projections: DataFrame, dataset: str) -> DataFrame:
    """Return the current edition's rows of ``dataset`` that have a year and a finite value."""
    return projections.filter(
        (F.col("file_name") == dataset + CURRENT_EDITION_SUFFIX) & is_valid_row()
    )


def get_invalid_rows(projections: DataFrame) -> DataFrame:
    """Return the current edition's rows that lack a year or a finite value, with the reason."""
    reason = F.when(F.isnull("aar"), "no year").otherwise("no finite value")
    current_rows = projections.filter(
        F.col("file_name").endswith(CURRENT_EDITION_SUFFIX)
    )
    return quarantine_rows(current_rows, ~is_valid_row(), reason)


def get_projected_electric_stock(
    projections: DataFrame, *vehicle_types: str
) -> DataFrame:
    """Return the unaggregated rows of the projected year-end stock of electric ``vehicles``."""
    predicate = (F.col("drivmiddel") == ELECTRIC) & F.col("type_navn").isin(
        *vehicle_types
    )
    stock = filter_current_edition(projections, STOCK).filter(predicate)
    return stock.select(
        "distrikt", "type_navn", "aar", F.col("vaerdi").alias("vehicles")
    )


def _aggregate_panels(
    df: DataFrame, panel_col: str, series_col: str, unit: int = 1
) -> DataFrame:
    renamed = df.withColumnsRenamed({panel_col: "panel", series_col: "series"})
    grouped = renamed.dropna(subset=["panel", "series"]).groupBy(
        "panel", "series", "aar"
    )
    return grouped.agg((F.sum("vaerdi") / unit).alias("amount"))


def compute_projection_totals(projections: DataFrame, dataset: str) -> DataFrame:
    """Sum national stock or sales by vehicle type (``panel``), fuel (``series``) and year.

    ``place`` is the position of the series in the legend, or null if it is not listed.
    """
    fuel = collapse_spaces(rename_labels("drivmiddel", SERIES_NAMES))
    is_grand_total = F.col("underkat").eqNullSafe(TOTAL) & (F.col("fuel") == ALL_FUELS)
    df = filter_current_edition(projections, dataset).withColumn("fuel", fuel)
    legend_rank = label_to_ordinal(
        "series", [SERIES_NAMES.get(name, name) for name in LEGEND_ORDER]
    )
    return _aggregate_panels(
        df.filter(~is_grand_total), "type_navn", "fuel"
    ).withColumn("place", legend_rank)


def compute_emissions_breakdown(projections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return national emissions in million tonnes, by sector and by defined source."""
    emissions = filter_current_edition(projections, EMISSIONS)
    source = F.col("type_navn")
    sector_totals, source_totals = (
        _aggregate_panels(
            emissions.filter(predicate), "sektor", "type_navn", TONNES_PER_UNIT
        )
        for predicate in (
            source == TOTAL,
            (source != TOTAL) & ~source.rlike(UNDEFINED_SOURCE_PATTERN),
        )
    )
    return (
        sector_totals.withColumn("place", label_to_ordinal("panel", SECTOR_ORDER)),
        source_totals.withColumn("place", label_to_ordinal("series", SOURCE_ORDER)),
    )


def projection_chart_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute projected stock per district and fuel, with its legend position and display unit."""
    stock = filter_current_edition(read_table(spark, input_dir, "projections"), STOCK)
    chart_window = Window.partitionBy("distrikt", "type_navn")
    return (
        stock.withColumn("fuel", collapse_spaces("drivmiddel"))
        .filter(F.isnotnull("type_navn") & (F.col("fuel") != TOTAL))
        .groupBy("distrikt", "type_navn", "fuel", "aar")
        .agg(
            label_to_ordinal("fuel", LEGEND_ORDER).alias("fuel_rank"),
            F.sum("vaerdi").alias("vehicles"),
        )
        .withColumn("unit", scale_unit(F.max("vehicles").over(chart_window)))
        .withColumns(
            {
                "unit_label": unit_label("unit"),
                "scaled": F.col("vehicles") / F.col("unit"),
            }
        )
    )


def emission_reduction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum projected emissions per district and sector, with shares and reduction vs. first year."""
    emissions = filter_current_edition(
        read_table(spark, input_dir, "projections"), EMISSIONS
    )
    totals = emissions.filter((F.col("type_navn") == TOTAL) & F.isnotnull("sektor"))
    sector_window = Window.partitionBy("distrikt", "sektor")
    baseline = max_where("tonnes", F.col("aar") == global_min(totals, "aar")).over(
        sector_window
    )
    return (
        totals.groupBy("distrikt", "sektor", "aar")
        .agg(F.sum("vaerdi").alias("tonnes"))
        # Partition by district so both windows share one shuffle. After aggregation, each
        # district has only one row per sector and year.
        .repartition("distrikt")
        .withColumns(
            {"share": share_of_total("tonnes", ["distrikt", "aar"]), "base": baseline}
        )
        .withColumn("reduction_pct", percent(F.col("base") - F.col("tonnes"), "base"))
        .drop("base")
    )
