"""Parse and clean the used-car import workbooks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import count_or_zero
from fleetgauge.operators.pick import dedupe_first
from fleetgauge.operators.sheets import (
    SHEET_KEY_COLUMNS,
    cell_at,
    promote_header,
    group_cells_into_rows,
)
from fleetgauge.plans import vocabulary as words
from fleetgauge.plans.deliveries.catalog import (
    IMPORT_FOLDER,
    parse_file_dates,
    skipped_sheets,
)
from fleetgauge.plans.deliveries.headers import IMPORT_FUEL_COLUMN

COUNT_COLUMN = 3
DELIVERY_KEY = ("sender_id", "date_from", "as_of")

# Maps each source label to its fuel group. Mild hybrids are grouped under petrol or diesel.
IMPORT_FUELS = {
    "Benzin": words.PETROL,
    "Benzin (MHEV)": words.PETROL,
    "Diesel": words.DIESEL,
    "Diesel (MHEV)": words.DIESEL,
    "El": words.ELECTRIC,
    "PHEV": words.PLUG_IN_HYBRID,
    words.TOTAL_ROW_LABEL: words.SHEET_TOTAL,
}


def _filter_import_cells(cells: DataFrame) -> DataFrame:
    return cells.filter(F.col("folder") == IMPORT_FOLDER)


def import_rows(cells: DataFrame) -> DataFrame:
    """Extract ``label`` and ``vehicles`` from each row below the header of a dated import sheet."""
    import_cells = _filter_import_cells(cells).filter(
        F.col("col_no").isin(IMPORT_FUEL_COLUMN, COUNT_COLUMN)
    )
    rows = group_cells_into_rows(import_cells).withColumn(
        "label", cell_at(IMPORT_FUEL_COLUMN)
    )
    data_rows = promote_header(rows, F.isnotnull("label"), **parse_file_dates())
    vehicles = count_or_zero(cell_at(COUNT_COLUMN)).alias("vehicles")
    valid_rows = data_rows.dropna(subset=["label", *DELIVERY_KEY])
    return valid_rows.select(
        *SHEET_KEY_COLUMNS, "row_no", "date_from", "as_of", "label", vehicles
    )


def import_counts(rows: DataFrame) -> DataFrame:
    """Deduplicate :func:`import_rows` by delivery and label, and map labels to ``fuel`` groups.

    Rows from duplicate files are matched on the raw label. Deduplicating by fuel group would drop
    a count wherever two labels map to the same group.
    """
    deduped = dedupe_first(
        rows, [*DELIVERY_KEY, "label"], ["file_name", "sheet", "row_no"]
    )
    fuel = words.map_register_fuel(F.col("label"), IMPORT_FUELS)
    return deduped.select(*DELIVERY_KEY, fuel.alias("fuel"), "vehicles")


def import_flow(rows: DataFrame) -> DataFrame:
    """Return import counts without total rows, using the delivery start date as ``period``."""
    details = import_counts(rows).filter(F.col("fuel") != words.SHEET_TOTAL)
    return details.select(
        "sender_id", F.col("date_from").alias("period"), "fuel", "vehicles"
    )


def skipped_import_sheets(cells: DataFrame) -> DataFrame:
    """Return the import sheets skipped because their dates or header are missing."""
    has_fuel = (F.col("col_no") == IMPORT_FUEL_COLUMN) & (F.col("cell") != "")
    return skipped_sheets(
        _filter_import_cells(cells), ["date_from", "as_of"], [has_fuel]
    )
