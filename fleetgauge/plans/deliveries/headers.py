"""Locate the header rows of register workbooks and report schema drift."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.text import normalize_name
from fleetgauge.operators.pick import dedupe_first
from fleetgauge.operators.sheets import (
    SHEET_KEY_COLUMNS,
    cell_at,
    group_cells_into_rows,
)
from fleetgauge.plans.deliveries.catalog import (
    BUS_FOLDER,
    IMPORT_FOLDER,
    REGISTRATIONS_KEYWORD,
    TRUCK_FOLDER,
)
from fleetgauge.sources.tables import read_table

# Truck and bus extracts have a banner of fixed height above the header.
HEADER_ROW = 10
BUS_REGISTRATIONS_HEADER_ROW = 11

# The banner in import extracts varies in height but never extends into the fuel column.
IMPORT_FUEL_COLUMN = 2


def is_column_header(name: str, header_row: Column | int = HEADER_ROW) -> Column:
    """Return whether a trimmed cell is the header of the column ``name``."""
    return (F.col("row_no") == header_row) & (F.upper("cell") == name)


def extract_header_cells(cells: DataFrame) -> DataFrame:
    """Return the header cells of all register sheets, each with a normalized ``column_name``.

    Duplicate names within a header are suffixed with their column number.
    """
    folder = F.col("folder")
    is_import = folder == IMPORT_FOLDER
    fixed_header_row = F.when(
        (folder == BUS_FOLDER) & F.col("file_name").contains(REGISTRATIONS_KEYWORD),
        BUS_REGISTRATIONS_HEADER_ROW,
    ).when(folder.isin(TRUCK_FOLDER, BUS_FOLDER), HEADER_ROW)
    candidate_rows = group_cells_into_rows(
        cells.filter(is_import | (F.col("row_no") == fixed_header_row))
    )
    non_banner_rows = candidate_rows.filter(
        ~is_import | cell_at(IMPORT_FUEL_COLUMN).isNotNull()
    )
    column_name = F.col("column_name")
    is_duplicate = (
        F.count("*").over(Window.partitionBy(*SHEET_KEY_COLUMNS, column_name)) > 1
    )
    return (
        dedupe_first(non_banner_rows, SHEET_KEY_COLUMNS, ["row_no"])
        .select(*SHEET_KEY_COLUMNS, F.explode("cells").alias("col_no", "cell"))
        .withColumn("column_name", normalize_name("cell"))
        .withColumn(
            "column_name",
            F.concat_ws("_", column_name, F.when(is_duplicate, F.col("col_no"))),
        )
    )


def header_inventory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report schema drift: each column name's frequency, spellings and positions, per folder."""
    headers = extract_header_cells(read_table(spark, input_dir, "sheet_cells"))
    return headers.groupBy("folder", "column_name").agg(
        F.count("*").alias("occurrences"),
        F.count_distinct("sender_id").alias("senders"),
        F.count_distinct("cell").alias("spellings"),
        F.min("col_no").alias("min_col"),
        F.max("col_no").alias("max_col"),
    )
