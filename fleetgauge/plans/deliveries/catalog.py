"""Derive metadata for delivered workbooks from their folder and file names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.periods import extract_date_range, extract_month_end
from fleetgauge.operators.pick import dedupe_first
from fleetgauge.operators.sheets import (
    FILE_KEY_COLUMNS,
    SHEET_KEY_COLUMNS,
    group_cells_into_rows,
)
from fleetgauge.sources.folders import materialize
from fleetgauge.sources.tables import Inputs

# Table names: worksheet cells, and the merged store's table with one row per file.
CELLS, FILES = "sheet_cells", "files"

# The delivery folders. Rail operators have a subfolder per year.
IMPORT_FOLDER = "Personbil"
TRUCK_FOLDER = "Lastbil"
BUS_FOLDER = "Bus"
REGISTER_FOLDERS = (IMPORT_FOLDER, TRUCK_FOLDER, BUS_FOLDER)
RAIL_FOLDER_PREFIX = "Tog/"

# File kinds, and the file name keywords used to classify register extracts.
RAIL = "rail"
IMPORT = "import"
STOCK = "stock"
REGISTRATIONS = "registrations"
OTHER = "other"
STOCK_KEYWORD = "Bestand"
REGISTRATIONS_KEYWORD = "Nyregistreringer"

# Truck weight classes. Files that predate the light/heavy split have neither in their name.
LIGHT = "lette"
HEAVY = "tunge"
COMBINED = "samlet"


def in_rail_folder() -> Column:
    return F.col("folder").startswith(RAIL_FOLDER_PREFIX)


def file_kind() -> Column:
    """Classify a file by its folder first, then by its name."""
    file_name = F.col("file_name")
    return (
        F.when(in_rail_folder(), RAIL)
        .when(F.col("folder") == IMPORT_FOLDER, IMPORT)
        .when(file_name.contains(STOCK_KEYWORD), STOCK)
        .when(file_name.contains(REGISTRATIONS_KEYWORD), REGISTRATIONS)
        .otherwise(OTHER)
    )


def parse_weight_class() -> Column:
    """Parse the truck weight class from the file name."""
    file_name = F.col("file_name")
    return (
        F.when(file_name.contains(LIGHT), LIGHT)
        .when(file_name.contains(HEAVY), HEAVY)
        .otherwise(COMBINED)
    )


def parse_file_dates() -> dict[str, Column]:
    """Parse the first and last day that a file covers into ``date_from`` and ``as_of``.

    A stock file has one date, used for both. A rail workbook's name gives only its last month.
    """
    first_date, second_date = extract_date_range("file_name")
    return {
        "date_from": F.when(~in_rail_folder(), first_date),
        "as_of": F.when(in_rail_folder(), extract_month_end("file_name"))
        .when(file_kind() == STOCK, first_date)
        .otherwise(second_date),
    }


def read_file_keys(inputs: Inputs) -> DataFrame:
    """Read workbook keys: one row per file from a merged store, otherwise one per raw cell."""
    merged_store = inputs.store(CELLS)
    return (merged_store.read(FILES) if merged_store else inputs(CELLS)).select(
        *FILE_KEY_COLUMNS
    )


def describe_files(named: DataFrame) -> DataFrame:
    """Return one row per distinct file key, with its ``file_kind``, ``weight`` and dates."""
    dates = F.struct(*(value.alias(name) for name, value in parse_file_dates().items()))
    # Emit the dates from a generator to block predicate pushdown. With plain columns, a later date
    # filter would be pushed below the distinct and parse the file name once per cell.
    return (
        named.select(*FILE_KEY_COLUMNS)
        .distinct()
        .withColumns({"file_kind": file_kind(), "weight": parse_weight_class()})
        .select("*", F.inline(F.array(dates)))
    )


def get_latest_files(files: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return the file with the latest ``as_of`` per group, breaking ties by ascending name."""
    return dedupe_first(
        files.filter(F.isnotnull("as_of")), group_keys, [F.desc("as_of"), "file_name"]
    )


def get_latest_files_per_year(files: DataFrame) -> DataFrame:
    """Return the latest file per sender, folder, kind, weight class and year (``aar``)."""
    group_keys = ["sender_id", "folder", "file_kind", "weight"]
    return get_latest_files(
        files.withColumn("aar", F.year("as_of")), [*group_keys, "aar"]
    )


def get_rows_for_files(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Return the worksheet rows of the given files, each with its file's ``as_of``.

    The file list is materialized first so Spark knows its size. If it is small enough to
    broadcast, cells from other files are filtered out as they are read.
    """
    selected_files = materialize(
        files.select(*FILE_KEY_COLUMNS, "as_of"), "chosen-files"
    )
    return group_cells_into_rows(cells.join(selected_files, list(FILE_KEY_COLUMNS)))


def skipped_sheets(
    cells: DataFrame, required_dates: Sequence[str], header_conditions: Sequence[Column]
) -> DataFrame:
    """Return the sheets that an extract cannot use, with the reason.

    A sheet has a valid header if each of ``header_conditions`` matches at least one of its cells.
    """
    dates = parse_file_dates()
    has_dates = F.array_min(
        F.array(*(dates[name].isNotNull() for name in required_dates))
    )
    has_header = F.array_min(
        F.array(*(F.count_if(condition) > 0 for condition in header_conditions))
    )
    reason = F.when(~has_dates, "no usable dates in the file name").when(
        ~has_header, "no header"
    )
    sheets = (
        cells.withColumn("cell", F.trim("cell"))
        .groupBy(*SHEET_KEY_COLUMNS)
        .agg(reason.alias("reason"))
    )
    return sheets.filter(F.isnotnull("reason"))


def file_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Catalogue the delivered workbooks: kind, weight class, dates and each year's last file."""
    files = describe_files(read_file_keys(Inputs(spark, input_dir)))
    latest_files = get_latest_files_per_year(files).select(
        *FILE_KEY_COLUMNS, F.lit(True).alias("last_of_year")
    )
    return files.join(latest_files, list(FILE_KEY_COLUMNS), "left").fillna(
        {"last_of_year": False}
    )
