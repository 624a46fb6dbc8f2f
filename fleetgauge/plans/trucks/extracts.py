"""Parse the truck workbooks (fuel by body type cross-tabs) into long format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import count_or_zero
from fleetgauge.functions.text import normalize_name
from fleetgauge.operators.aggregates import known_sum, sum_where
from fleetgauge.operators.sheets import (
    FILE_KEY_COLUMNS,
    cell_at,
    find_column_number,
    promote_header,
    group_cells_into_rows,
    unpivot_columns,
)
from fleetgauge.plans import vocabulary as words
from fleetgauge.plans.deliveries import catalog
from fleetgauge.plans.deliveries.headers import HEADER_ROW, is_column_header

# Headers of the two non-count columns. Every other header is a body type or TOTAL.
FUEL_HEADER = "DRIVKRAFT"
ROW_NUMBER_HEADER = "NR_"

# Maps each row label to its fuel group.
TRUCK_FUELS = {
    "Diesel": words.DIESEL,
    "El": words.ELECTRIC,
    "Gas": words.GAS,
    words.TOTAL_ROW_LABEL: words.SHEET_TOTAL,
}

# Composite key of a count column within one sender's deliveries.
COUNT_COLUMN_KEYS = ("file_kind", "weight", "date_from", "as_of", "body_type")


def _filter_truck_cells(cells: DataFrame) -> DataFrame:
    is_extract = catalog.file_kind().isin(catalog.STOCK, catalog.REGISTRATIONS)
    return cells.filter((F.col("folder") == catalog.TRUCK_FOLDER) & is_extract)


def truck_rows(cells: DataFrame) -> DataFrame:
    """Unpivot the dated truck sheets to one row per count, without aggregating.

    Unparseable counts become 0. Filters on ``file_kind`` and ``weight`` are pushed down to the
    scan, so each query reads only the files it needs.
    """
    normalized_names = F.transform_values("cells", lambda _, text: normalize_name(text))
    data_rows = promote_header(
        group_cells_into_rows(
            _filter_truck_cells(cells).filter(F.col("row_no") >= HEADER_ROW)
        ),
        F.col("row_no") == HEADER_ROW,
        fuel_column=find_column_number("cells", FUEL_HEADER),
        body_types=F.map_filter(
            normalized_names, lambda _, n: ~n.isin(FUEL_HEADER, ROW_NUMBER_HEADER)
        ),
        **catalog.parse_file_dates(),
    )
    labelled_rows = data_rows.withColumn("label", cell_at("fuel_column"))
    enriched_rows = labelled_rows.dropna(
        subset=["label", "date_from", "as_of"]
    ).withColumns(
        {
            "file_kind": catalog.file_kind(),
            "weight": catalog.parse_weight_class(),
            "fuel": words.map_register_fuel(F.col("label"), TRUCK_FUELS),
        }
    )
    return unpivot_columns(enriched_rows, "body_types", "body_type").select(
        *FILE_KEY_COLUMNS,
        *COUNT_COLUMN_KEYS,
        "fuel",
        count_or_zero("cell").alias("vehicles"),
    )


def skipped_truck_sheets(cells: DataFrame) -> DataFrame:
    """Return the truck sheets that are missing dates or a fuel column."""
    header_conditions = [is_column_header(FUEL_HEADER)]
    return catalog.skipped_sheets(
        _filter_truck_cells(cells), ["date_from", "as_of"], header_conditions
    )
