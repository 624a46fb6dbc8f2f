"""Extract tables from worksheets that are stored as one row per cell.

Cells are first grouped into worksheet rows, map-side where possible. Header values are then
propagated to body rows with a per-sheet window. Group sizes are bounded by the file format's limits
for a row (16,384 cells) and a sheet (1,048,576 rows), regardless of how many files a sender has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName, as_column
from fleetgauge.functions.text import normalize_name

FILE_KEY_COLUMNS = ("sender_id", "folder", "file_name")
SHEET_KEY_COLUMNS = (*FILE_KEY_COLUMNS, "sheet")


def _sheet_window() -> Window:
    return Window.partitionBy(*SHEET_KEY_COLUMNS).orderBy("row_no")


def drop_blank_cells(cells: DataFrame) -> DataFrame:
    """Trim cells and drop the empty ones, which also removes blank rows."""
    return cells.withColumn("cell", F.trim("cell")).filter(F.col("cell") != "")


def group_cells_into_rows(cells: DataFrame) -> DataFrame:
    """Return one row per non-blank worksheet row; ``cells`` maps column numbers to trimmed text.

    Any additional input columns are preserved and must be file-level or sheet-level attributes.
    """
    row_keys = cells.drop("col_no", "cell").columns
    cell_map = F.map_from_entries(F.collect_list(F.struct("col_no", "cell")))
    return drop_blank_cells(cells).groupBy(*row_keys).agg(cell_map.alias("cells"))


def cell_at(col_no: ColumnOrName | int, cells_col: str = "cells") -> Column:
    """Return the text in column ``col_no`` of a worksheet row, or null if it is blank."""
    return F.try_element_at(
        cells_col, F.lit(col_no) if isinstance(col_no, int) else col_no
    )


def find_column_number(header: ColumnOrName, name: str) -> Column:
    """Return the number of the leftmost column whose normalised header equals ``name``."""
    matching = F.map_filter(header, lambda _, text: normalize_name(text) == name)
    return F.array_min(F.map_keys(matching))


def promote_header(
    rows: DataFrame, is_header: Column, **header_exprs: Column
) -> DataFrame:
    """Keep the rows below each sheet's header, which is its first row matching ``is_header``.

    ``header_exprs`` derive values from the header row, such as a column's position. Each expression
    is evaluated on that row only and added as a column to the rows below it.
    """
    header_struct = F.struct(*(expr.alias(name) for name, expr in header_exprs.items()))
    preceding_rows = _sheet_window().rowsBetween(Window.unboundedPreceding, -1)
    header_values = F.first(F.when(is_header, header_struct), ignorenulls=True).over(
        preceding_rows
    )
    body = rows.withColumn("_layout", header_values).filter(F.isnotnull("_layout"))
    return body.select(*rows.columns, "_layout.*")


def trim_footer(rows: DataFrame) -> DataFrame:
    """Drop each sheet's last row."""
    with_next_row = rows.withColumn("_next_row", F.lead("row_no").over(_sheet_window()))
    return with_next_row.filter(F.isnotnull("_next_row")).drop("_next_row")


def unpivot_columns(body: DataFrame, headers_col: str, output_col: str) -> DataFrame:
    """Unpivot body rows using ``headers_col``, a map from column number to header.

    ``output_col`` holds the header and ``cell`` the corresponding text (null if blank).
    Columns with a null header are skipped.
    """
    exploded = body.select("*", F.explode(headers_col).alias("col_no", output_col))
    return exploded.filter(F.isnotnull(output_col)).withColumn(
        "cell", cell_at("col_no")
    )


def forward_fill(column: ColumnOrName) -> Column:
    """Return the last non-null value from the preceding rows of the same sheet."""
    preceding_rows = _sheet_window().rowsBetween(Window.unboundedPreceding, -1)
    return F.last(as_column(column), ignorenulls=True).over(preceding_rows)


def split_stacked_tables(
    rows: DataFrame, is_start: Column, is_end: Column
) -> DataFrame:
    """Return the body rows of stacked tables, each with its table's ``title`` and ``header``.

    A table consists of a row matching ``is_start``, a title row, a header row and a body. It ends
    at the next row matching ``is_start`` or ``is_end``.
    """
    window = _sheet_window()
    is_start = F.coalesce(is_start, F.lit(False))
    is_end = F.coalesce(is_end, F.lit(False))
    flagged = rows.withColumns({"_opens": is_start, "_boundary": is_start | is_end})
    is_boundary = F.col("_boundary")
    is_header = (
        F.lag("_opens", 2).over(window)
        & ~F.lag("_boundary").over(window)
        & ~is_boundary
    )
    # A header row starts a table body; a boundary row ends it by resetting the header to null.
    table_marker = F.struct(
        F.lag(cell_at(1)).over(window).alias("title"),
        F.when(is_header, F.col("cells")).alias("header"),
    )
    return (
        flagged.withColumn("_turn", F.when(is_header | is_boundary, table_marker))
        .withColumn("_table", forward_fill("_turn"))
        .filter(F.isnull("_turn") & F.isnotnull("_table.header"))
        .select(*rows.columns, "_table.*")
    )
