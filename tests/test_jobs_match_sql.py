"""Compare each job with its DuckDB reference query on typical, edge-case and empty tables."""

import pytest

from fleetgauge.jobs import JOBS
from tests.support.ahead import run_in_background
from tests.support.compare import assert_matches_sql
from tests.support.statements import get_sql_statement

# These jobs have no reference query; other modules test them by brute force or with dedicated files.
JOBS_WITHOUT_SQL = {
    "adoption_curve_fit",
    "charger_site_estimates",
    "charger_workbook_extracts",
    "delivery_gaps",
    "district_fuel_clusters",
    "electric_registration_forecast",
    "electric_share_quantiles",
    "monthly_report_update",
    "pdf_download_manifest",
    "projection_files_load",
    "refresh_from_sources",
    "registration_seasonal_factors",
    "workbook_decode",
    "workbook_inbox_merge",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, medium_dir, awkward_dir, empty_dir):
    input_dirs = {"ordinary": medium_dir, "awkward": awkward_dir, "empty": empty_dir}

    def compare(name: str, tables: str) -> int:
        result_df = JOBS[name](spark, input_dirs[tables])
        return assert_matches_sql(
            result_df, input_dirs[tables], get_sql_statement(name)
        )

    with run_in_background(request, compare) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["ordinary", "awkward", "empty"])
@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITHOUT_SQL]
)
def test_job_matches_sql(request, comparisons, name, tables):
    rows_compared = comparisons[request.node.nodeid].result()
    assert rows_compared > 0 or tables == "empty"
