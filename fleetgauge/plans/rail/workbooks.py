"""Parse the vertically stacked tables in the rail operators' yearly workbooks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.categories import label_to_ordinal, recode
from fleetgauge.functions.danish import MONTH_ABBREVIATIONS
from fleetgauge.functions.numbers import parse_decimal
from fleetgauge.operators.sheets import (
    SHEET_KEY_COLUMNS,
    cell_at,
    group_cells_into_rows,
    split_stacked_tables,
    unpivot_columns,
)
from fleetgauge.plans.deliveries.catalog import in_rail_folder
from fleetgauge.sources.tables import read_table

# First-column markers for the start of a table and the start of its footnotes.
TABLE_MARKER_PATTERN = "Tabel [0-9]"
NOTE_HEADINGS = ("Bemærkninger", "Beregningsprincipper generelt:")

# Maps each header to its maaned value: the twelve months, then the year to date.
YEAR_TO_DATE = "aar_til_dato"
PERIOD_HEADERS = {
    **{month: month for month in MONTH_ABBREVIATIONS},
    "År til dato": YEAR_TO_DATE,
}


def month_rank() -> Column:
    """Return a sort key that puts ``maaned`` in calendar order, with the year to date last."""
    return label_to_ordinal("maaned", list(PERIOD_HEADERS.values()))


def extract_table_rows(rows_df: DataFrame) -> DataFrame:
    """Extract body rows with a non-null ``label``, plus their table's ``title`` and ``corner``."""
    first_cell = cell_at(1)
    body_df = split_stacked_tables(
        rows_df, first_cell.rlike(TABLE_MARKER_PATTERN), first_cell.isin(*NOTE_HEADINGS)
    )
    labelled_df = body_df.withColumns(
        {"corner": cell_at(1, "header"), "label": first_cell}
    )
    return labelled_df.filter(F.isnotnull("label"))


def unpivot_periods(rows_df: DataFrame) -> DataFrame:
    """Unpivot the period columns to one row per non-null cell, with ``maaned`` and ``amount``."""
    return (
        unpivot_columns(rows_df, "header", "heading")
        .withColumn("maaned", recode("heading", PERIOD_HEADERS))
        .withColumn("amount", parse_decimal("cell"))
        .filter((F.col("col_no") > 1) & F.isnotnull("cell") & F.isnotnull("maaned"))
        .drop("cells", "header", "heading", "cell")
    )


def rail_sheet_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each rail sheet's stacked tables into long format: title, label, month and value."""
    cells_df = read_table(spark, input_dir, "sheet_cells").filter(in_rail_folder())
    values_df = unpivot_periods(extract_table_rows(group_cells_into_rows(cells_df)))
    return values_df.select(
        *SHEET_KEY_COLUMNS,
        "row_no",
        "col_no",
        "title",
        "corner",
        "label",
        "maaned",
        "amount"
    )
