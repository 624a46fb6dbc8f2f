"""Parse the bus workbooks: yearly stock files and a registration file covering all quarters."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import count_or_zero
from fleetgauge.functions.periods import parse_quarter, quarter_is_complete
from fleetgauge.operators.sheets import (
    FILE_KEY_COLUMNS,
    cell_at,
    find_column_number,
    promote_header,
    trim_footer,
    unpivot_columns,
)
from fleetgauge.plans import vocabulary as words
from fleetgauge.plans.deliveries import catalog
from fleetgauge.plans.deliveries.headers import (
    BUS_REGISTRATIONS_HEADER_ROW,
    HEADER_ROW,
    is_column_header,
)

# Normalised headers of the fuel, usage and stock columns.
FUEL_HEADER = "DRIVKRAFT"
USAGE_HEADER = "ANVENDELSE"
STOCK_HEADER = "BESTAND"

# The fuel label of a registration sheet's total row.
TOTAL_LABEL = "Total"

# Maps each source fuel label to its fuel group.
BUS_FUELS = {"Diesel": words.DIESEL, "El": words.ELECTRIC}


def _filter_bus_cells(cells: DataFrame, *file_kinds: str) -> DataFrame:
    return cells.filter(
        (F.col("folder") == catalog.BUS_FOLDER) & catalog.file_kind().isin(*file_kinds)
    )


def _extract_detail_rows(
    rows: DataFrame, header_row: int, **header_exprs: Column
) -> DataFrame:
    """Return the body rows that have both a fuel and a usage, which excludes subtotals."""
    body = promote_header(
        rows.filter(F.col("row_no") >= header_row),
        F.col("row_no") == header_row,
        fuel_column=find_column_number("cells", FUEL_HEADER),
        usage_column=find_column_number("cells", USAGE_HEADER),
        **header_exprs,
    )
    return (
        body.withColumns(
            {"label": cell_at("fuel_column"), "anvendelse": cell_at("usage_column")}
        )
        .dropna(subset=["label", "anvendelse"])
        .withColumn("fuel", words.map_register_fuel(F.col("label"), BUS_FUELS))
    )


def yearly_stock_files(named: DataFrame) -> DataFrame:
    """Return the latest stock file per sender and year among the files listed in ``named``."""
    return catalog.get_latest_files_per_year(
        catalog.describe_files(_filter_bus_cells(named, catalog.STOCK))
    )


def newest_registration_files(named: DataFrame) -> DataFrame:
    """Return the latest registration file per sender among the files listed in ``named``."""
    files = catalog.describe_files(_filter_bus_cells(named, catalog.REGISTRATIONS))
    return catalog.get_latest_files(files, ["sender_id"])


def stock_rows(
    cells: DataFrame, choose: Callable = catalog.describe_files
) -> DataFrame:
    """Return bus counts per detail row of the stock files ``choose`` selects (default: all)."""
    stock_cells = _filter_bus_cells(cells, catalog.STOCK)
    rows = trim_footer(catalog.get_rows_for_files(stock_cells, choose(stock_cells)))
    details = _extract_detail_rows(
        rows, HEADER_ROW, stock_column=find_column_number("cells", STOCK_HEADER)
    )
    vehicles = count_or_zero(cell_at("stock_column")).alias("vehicles")
    valid_rows = details.filter(F.isnotnull("stock_column"))
    return valid_rows.select(*FILE_KEY_COLUMNS, "as_of", "anvendelse", "fuel", vehicles)


def registration_rows(
    cells: DataFrame, choose: Callable = catalog.describe_files
) -> DataFrame:
    """Return bus counts per detail row and completed quarter of the selected registration files."""
    registration_cells = _filter_bus_cells(cells, catalog.REGISTRATIONS)
    details = _extract_detail_rows(
        catalog.get_rows_for_files(registration_cells, choose(registration_cells)),
        BUS_REGISTRATIONS_HEADER_ROW,
        quarters=F.transform_values("cells", lambda _, header: parse_quarter(header)),
    )
    return (
        unpivot_columns(
            details.filter(F.col("label") != TOTAL_LABEL), "quarters", "period"
        )
        .filter(quarter_is_complete("period", "as_of"))
        .select(
            *FILE_KEY_COLUMNS,
            "period",
            "anvendelse",
            "fuel",
            count_or_zero("cell").alias("vehicles"),
        )
    )


def aggregate_by_sender(rows: DataFrame) -> DataFrame:
    """Sum the selected files' vehicle counts by sender, date, usage and fuel."""
    keys = rows.drop("folder", "file_name", "vehicles").columns
    return rows.groupBy(*keys).agg(F.sum("vehicles").alias("vehicles"))


def bus_stock(cells: DataFrame) -> DataFrame:
    """Return bus stock by usage and fuel from the latest stock file per sender and year."""
    return aggregate_by_sender(stock_rows(cells, yearly_stock_files))


def bus_registrations(cells: DataFrame) -> DataFrame:
    """Return new buses by usage, fuel and completed quarter from each sender's latest file."""
    return aggregate_by_sender(registration_rows(cells, newest_registration_files))


def skipped_bus_sheets(cells: DataFrame) -> DataFrame:
    """Return the stock and registration sheets that are missing a date or a required column."""
    is_stock = catalog.file_kind() == catalog.STOCK
    header_row = F.when(is_stock, HEADER_ROW).otherwise(BUS_REGISTRATIONS_HEADER_ROW)
    header_checks = [
        is_column_header(FUEL_HEADER, header_row),
        is_column_header(USAGE_HEADER, header_row),
        is_column_header(STOCK_HEADER, header_row) | ~is_stock,
    ]
    bus_cells = _filter_bus_cells(cells, catalog.STOCK, catalog.REGISTRATIONS)
    return catalog.skipped_sheets(bus_cells, ["as_of"], header_checks)
