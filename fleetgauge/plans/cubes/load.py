"""Load the raw stock cube into a table that analysts can query directly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.combine import decode_labels
from fleetgauge.operators.yearfold import unpack_years
from fleetgauge.plans.cubes.cells import (
    SERIES_KEY,
    pivot_cells_by_year,
    map_fuel_group,
    slice_cube,
    undated_rows,
)
from fleetgauge.plans.vocabulary import CARS, USAGES, VANS
from fleetgauge.sources.editions import OutputFolder
from fleetgauge.sources.tables import read_table

CODED_DIMENSIONS = ("omraade", "biltype", "brug", "driv")

# Usage labels are truncated to "I alt", "I hus" and "I erh".
USAGE_LABEL_LENGTH = 5


def build_labelled_stock(cube: DataFrame, codebook: DataFrame) -> DataFrame:
    """Deduplicate and label car and van cells with a valid month. Suppressed counts stay null."""
    cars_and_vans = slice_cube(cube, biltype=(CARS, VANS), brug=USAGES)
    label_cols = {"omraade": "area_label", "brug": "usage_label", "driv": "fuel_label"}
    packed_df = decode_labels(
        pivot_cells_by_year(cars_and_vans, "omraade", keep_suppressed=True),
        codebook,
        label_cols,
    )
    enriched_df = packed_df.withColumns(
        {
            "usage_label": F.substring("usage_label", 1, USAGE_LABEL_LENGTH),
            "fuel": map_fuel_group("fuel_label", keep_total=True),
        }
    )
    cells = unpack_years(enriched_df, "vehicles")
    return cells.select(*SERIES_KEY, "period", *label_cols.values(), "fuel", "vehicles")


def unlabelled_codes(cube: DataFrame, codebook: DataFrame) -> DataFrame:
    """Return the cube's codes that are missing from the codebook, with a row count for each."""
    return (
        cube.groupBy(*CODED_DIMENSIONS)
        .count()
        .unpivot("count", CODED_DIMENSIONS, "dimension", "code")
        .join(codebook, ["dimension", "code"], "left_anti")
        .groupBy("dimension", "code")
        .agg(F.sum("count").alias("row_count"))
    )


def stock_cube_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the car and van stock with dates and labels, partitioned by vehicle type and year.

    Rows with an invalid month code go to ``quarantine``, and codes without a label are listed in
    ``unlabelled_codes``.
    """
    cube = read_table(spark, input_dir, "stock_cube")
    codebook = read_table(spark, input_dir, "codebook")
    output_tables = OutputFolder.for_job(
        spark, "stock_cube_load", output_dir
    ).write_bundle(
        {
            "stock": build_labelled_stock(cube, codebook).withColumn(
                "aar", F.year("period")
            ),
            "quarantine": undated_rows(cube),
            "unlabelled_codes": unlabelled_codes(cube, codebook),
        },
        partition_by={"stock": ("biltype", "aar")},
    )
    return output_tables["stock"].drop("aar")
