"""Compute reference vehicle reports in SQL, on tables merged independently of the library."""

from pathlib import Path

from fleetgauge.plans.cubes.sql import CUBE_REVISION_MERGE
from fleetgauge.plans.reports import sql
from tests.support.compare import fetch_sql_rows
from tests.support.tables import write_tables
from tests.support.workbooks import reference_merge

REPORT_POINT_COLUMNS = {
    "car_report": "figure, '-', kind, period, fuel, vehicles, share, net_change, gap",
    "van_report": "figure, brug, kind, period, fuel, vehicles, share, net_change, gap",
    "truck_report": "*",
    "bus_report": "figure, segment, kind, period, fuel, vehicles::double, share, NULL, NULL",
}


def get_report_points(input_dir: str) -> dict[tuple, tuple]:
    """Return the values of every report's data points, computed from the raw tables."""
    return {
        (report, *row[:5]): row[5:]
        for report, columns in REPORT_POINT_COLUMNS.items()
        for row in fetch_sql_rows(
            input_dir, f"SELECT {columns} FROM ({getattr(sql, report.upper())})"
        )
    }


def get_merged_report_points(input_dir: str, tmp_dir: Path) -> dict[tuple, tuple]:
    """Return the report data points after merging the revisions and workbooks in ``input_dir``."""
    cells_by_file, _ = reference_merge(input_dir)
    cube_query = f"SELECT distrikt, '', * EXCLUDE (distrikt, action) FROM ({CUBE_REVISION_MERGE})"
    unchanged_tables = ("registration_cube", "codebook", "projections")
    merged_dir = write_tables(
        tmp_dir,
        stock_cube=fetch_sql_rows(input_dir, cube_query),
        sheet_cells=[
            (*file_key, *cell)
            for file_key, cells in cells_by_file.items()
            for cell in cells
        ],
        **{
            name: fetch_sql_rows(input_dir, f"FROM {name}") for name in unchanged_tables
        },
    )
    return get_report_points(merged_dir)
