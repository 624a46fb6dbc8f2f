"""Tests for materialized national totals and the reports that read them instead of the cubes."""

from datetime import datetime
from pathlib import Path
from random import Random

import pytest

from fleetgauge.plans.cubes import totals
from fleetgauge.plans.cubes.revisions import merge_revisions
from fleetgauge.plans.cubes.sql import CUBE_REVISION_MERGE
from fleetgauge.plans.refresh.current import refresh_from_sources
from fleetgauge.plans.sql import is_valid_month_code
from fleetgauge.sources.editions import OutputFolder
from fleetgauge.sources.tables import SCHEMAS, Inputs
from tests.support.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.support.tables import CODEBOOK, cube_row, make_unreadable, write_file

pytestmark = pytest.mark.usefixtures("side_by_side")

LATER = datetime(2025, 2, 1)


def write(folder: Path, table: str, name: str, *rows: tuple) -> Path:
    write_file(path := folder / f"{table}.parquet" / f"{name}.parquet", table, rows)
    return path


def summed(cube: str) -> str:
    distinct_cells_sql = (
        f"SELECT DISTINCT distrikt, biltype, brug, driv, tid, indhold FROM {cube}"
    )
    return f"""SELECT biltype, brug, driv, tid, sum(indhold)::BIGINT AS indhold FROM ({distinct_cells_sql})
        WHERE {is_valid_month_code("tid")} AND indhold IS NOT NULL GROUP BY ALL"""


def test_incremental_registration_totals_match_full_recompute(
    spark, tmp_path, awkward_dir
):
    output = OutputFolder(spark, f"{tmp_path}/out")
    rng = Random(2)
    rows = fetch_sql_rows(awkward_dir, "FROM registration_cube ORDER BY ALL")
    months = sorted({row[5] for row in rows})
    for files_to_write, files_to_delete in (("abc", ""), ("bd", ""), ("", "a")):
        for name in files_to_write:
            sampled_months = rng.sample(months, len(months) // 2)
            sampled_rows = [
                row for row in rows if row[5] in sampled_months and rng.random() < 0.7
            ]
            write(tmp_path, totals.REGISTRATIONS, name, *sampled_rows)
        for name in files_to_delete:
            (tmp_path / "registration_cube.parquet" / f"{name}.parquet").unlink()
        edition = totals.merge_registrations(output, str(tmp_path))
        totals_df = edition.read(totals.TOTALS)
        assert (
            assert_matches_sql(totals_df, str(tmp_path), summed(totals.REGISTRATIONS))
            > 0
        )
    invalid_month_sql = f"FROM registration_cube WHERE NOT {is_valid_month_code('tid')}"
    assert (
        assert_matches_sql(
            edition.read("quarantine").drop("reason"), str(tmp_path), invalid_month_sql
        )
        > 0
    )
    assert totals.merge_registrations(output, str(tmp_path)).name == edition.name


def test_stock_totals_match_merged_cube(spark, tmp_path, awkward_dir):
    output = OutputFolder(spark, f"{tmp_path}/out")
    rng = Random(3)
    for step in range(2):
        for table, name in (("stock_cube", "rewritten"), ("cube_revisions", str(step))):
            rows = fetch_sql_rows(awkward_dir, f"FROM {table} ORDER BY ALL")
            write(tmp_path, table, name, *rng.sample(rows, len(rows) // 2))
        totals_df = merge_revisions(output, str(tmp_path)).read(totals.TOTALS)
        assert (
            assert_matches_sql(
                totals_df, str(tmp_path), summed(f"({CUBE_REVISION_MERGE})")
            )
            > 0
        )


def test_totals_version_excludes_files_added_after_aggregation(spark, tmp_path):
    write(tmp_path, totals.REGISTRATIONS, "a", cube_row("2024M12", 5))
    edition = totals.merge_registrations(
        OutputFolder(spark, f"{tmp_path}/out"), str(tmp_path)
    )
    raw = Inputs(spark, str(tmp_path))
    materialized = Inputs(spark, str(tmp_path), {totals.REGISTRATION_TOTALS: edition})
    assert totals.get_registration_totals_version(
        materialized
    ) == totals.get_registration_totals_version(raw)
    write(tmp_path, totals.REGISTRATIONS, "b", cube_row("2025M01", 6))
    assert totals.get_registration_totals_version(
        materialized
    ) != totals.get_registration_totals_version(raw)


def test_refresh_publishes_new_month_without_reading_previous_months(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    initial_rows = {
        "codebook": CODEBOOK,
        "stock_cube": [cube_row("2024M12", 50), cube_row("2024M12", 30, distrikt=2)],
        "registration_cube": [cube_row("2024M12", 5), cube_row("2024-12", 1)],
        "charger_outlets": [
            (1, "main", datetime(2024, 12, 1), None, "001", 1, None, "8")
        ],
    }
    files = {
        table: write(input_dir, table, "1", *initial_rows.get(table, []))
        for table in SCHEMAS
    }
    refresh_from_sources(spark, str(input_dir), str(output_dir))
    make_unreadable(files["stock_cube"], files["registration_cube"])
    make_unreadable(*output_dir.glob("stock_cube/**/tid=2024M12/*.parquet"))

    write(input_dir, "stock_cube", "2", cube_row("2025M01", 90))
    write(input_dir, "registration_cube", "2", cube_row("2025M01", 7))
    car_report_df = refresh_from_sources(
        spark, str(input_dir), str(output_dir), LATER
    ).filter("report = 'car_report'")
    annual_df = car_report_df.filter(
        "figure = 'year_end_stock' OR figure = 'registration_mix' AND kind = 'year'"
    )
    expected = [(2024, 5), (2025, 7), (2024, 80), (2025, 90)]
    assert_same_rows(annual_df.selectExpr("year(period)", "vehicles"), expected)
    quarantined_df = OutputFolder(spark, f"{output_dir}/car_report").read(
        "quarantined_registrations"
    )
    assert_same_rows(
        quarantined_df["tid", "reason"], [("2024-12", "invalid month code")]
    )
    charger_edition = OutputFolder(spark, f"{output_dir}/charger_report").current()
    assert charger_edition.number == 1
    assert_same_rows(
        charger_edition.read("cars_per_outlet")[["cars_per_outlet"]], [(10,)]
    )
