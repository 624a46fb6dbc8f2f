"""Tests for detecting tables in worksheets and parsing the vehicle register's workbooks."""

from datetime import date


import pytest

from fleetgauge.operators import sheets
from fleetgauge.plans.buses.extracts import bus_registrations, bus_stock
from fleetgauge.plans.buses.load import bus_stock_extracts
from fleetgauge.plans.imports.load import used_import_extracts
from fleetgauge.plans.trucks.load import truck_extracts
from fleetgauge.sources.editions import OutputFolder
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import make_df, sheet, write_tables

pytestmark = pytest.mark.usefixtures("side_by_side")

UNDATED = "no usable dates in the file name"
HEADLESS = "no header"


def make_sheet_rows(spark, rows: dict):
    return sheets.group_cells_into_rows(
        make_df(spark, "sheet_cells", sheet("f", "n", rows))
    )


def skipped(spark, output_dir) -> list[tuple]:
    skipped_df = OutputFolder(spark, str(output_dir)).read("skipped")
    return collect_rows(skipped_df.select("file_name", "reason"))


def test_drops_blank_cells_and_rows(spark):
    rows_df = make_sheet_rows(spark, {1: [" a ", "", "b"], 2: ["  "]})
    assert collect_rows(rows_df.select("row_no", "cells")) == [(1, {1: "a", 3: "b"})]


def test_promote_header_uses_first_matching_row(spark):
    rows_df = make_sheet_rows(
        spark, {1: ["Banner"], 4: ["x", "n", "N"], 6: ["a", "1", "2"], 7: ["b", "n"]}
    )
    is_header = sheets.cell_at(2).isNotNull()
    body_df = sheets.promote_header(
        rows_df, is_header, place=sheets.find_column_number("cells", "N")
    )
    assert_same_rows(
        body_df.select("row_no", sheets.cell_at("place")), [(6, "1"), (7, "n")]
    )


def test_trim_footer_drops_last_non_blank_row(spark):
    rows_df = sheets.trim_footer(
        make_sheet_rows(spark, {1: ["a"], 5: [None, "total"], 9: [" "]})
    )
    assert collect_rows(rows_df.select("row_no")) == [(1,)]


def test_stacked_tables_end_at_next_marker_or_notes(spark):
    col_values = [
        "intro",
        "#",
        "A",
        "h1",
        "a1",
        " ",
        "a2",
        "#",
        "cut short",
        "#",
        None,
        "h2",
        "b1",
    ]
    col_values += ["notes", "x", "y", "z"]
    rows_df = make_sheet_rows(
        spark,
        {n: [text] if text else [None, "."] for n, text in enumerate(col_values, 1)},
    )
    first_cell = sheets.cell_at(1)
    body_df = sheets.split_stacked_tables(
        rows_df, first_cell == "#", first_cell == "notes"
    )
    assert_same_rows(
        body_df.select("title", sheets.cell_at(1, "header"), first_cell),
        [("A", "h1", "a1"), ("A", "h1", "a2"), (None, "h2", "b1")],
    )


def test_used_imports_deduplicate_files_and_sum_by_fuel_group(spark, tmp_path):
    rows = {1: ["Banner"], 3: ["Nr.", "Drivkraft"], 4: ["1", "Benzin", "10"]}
    rows[5] = ["2", "Benzin (MHEV)", "4"]
    file_names = [
        "I, 01-05-2024 - 31-05-2024.xlsx",
        "I, 01.05.2024 - 31.05.2024 (2).xlsx",
        "I.xlsx",
    ]
    cells = [
        cell for file_name in file_names for cell in sheet("Personbil", file_name, rows)
    ]
    cells += sheet("Personbil", "01-06-2024 30-06-2024", {1: ["Banner"]})
    input_dir = write_tables(tmp_path / "in", sheet_cells=cells)
    imports_df = used_import_extracts(spark, input_dir, str(tmp_path / "out"))
    assert collect_rows(imports_df) == [
        (1, date(2024, 5, 1), date(2024, 5, 31), "Benzin", 14)
    ]
    assert_same_rows(
        skipped(spark, tmp_path / "out"),
        [("I.xlsx", UNDATED), ("01-06-2024 30-06-2024", HEADLESS)],
    )


def test_truck_extracts_default_blank_counts_to_zero_and_report_skipped_sheets(
    spark, tmp_path
):
    rows = [
        ["Nr.", "Tank", " drivkraft", "Total"],
        ["1", None, "Elektrisk", "3"],
        ["2", "9"],
    ]
    cells = sheet(
        "Lastbil", "Bestand lette 31-10-2024.xlsx", dict(enumerate(rows, start=10))
    )
    cells += sheet(
        "Lastbil", "Bestand 31-02-2024.xlsx", dict(enumerate(rows, start=10))
    )
    cells += sheet("Lastbil", "Bestand 31-01-2024.xlsx", dict(enumerate(rows, start=9)))
    input_dir = write_tables(tmp_path / "in", sheet_cells=cells)
    trucks_df = truck_extracts(spark, input_dir, str(tmp_path / "out"))
    assert_same_rows(
        trucks_df.select("weight", "body_type", "fuel", "vehicles"),
        [("lette", "TANK", "El", 0), ("lette", "TOTAL", "El", 3)],
    )
    assert_same_rows(
        skipped(spark, tmp_path / "out"),
        [("Bestand 31-02-2024.xlsx", UNDATED), ("Bestand 31-01-2024.xlsx", HEADLESS)],
    )


def bus_stock_sheet(
    file_name: str, count: str, count_header: str = "Bestand"
) -> list[tuple]:
    rows = [
        ["Drivkraft", "Anvendelse", count_header],
        ["El", "Rute", count],
        ["El", None, count],
    ]
    return sheet(
        "Bus", file_name, dict(enumerate([*rows, ["Total", "Alle", count]], start=10))
    )


def test_bus_stock_skips_superseded_files_subtotals_and_footer(spark):
    cells = bus_stock_sheet("Bestand 30-06-2024", "5") + bus_stock_sheet(
        "Bestand 30-09-2024", "7"
    )
    stock_df = bus_stock(make_df(spark, "sheet_cells", cells))
    assert collect_rows(stock_df) == [(1, date(2024, 9, 30), "Rute", "El", 7)]


def test_invalid_bus_sheets_are_reported_as_skipped(spark, tmp_path):
    cells = bus_stock_sheet("Bestand kladde", "5") + bus_stock_sheet(
        "Bestand 30-09-2024", "7", "N"
    )
    input_dir = write_tables(tmp_path / "in", sheet_cells=cells)
    assert bus_stock_extracts(spark, input_dir, str(tmp_path / "out")).isEmpty()
    assert_same_rows(
        skipped(spark, tmp_path / "out"),
        [("Bestand kladde", UNDATED), ("Bestand 30-09-2024", HEADLESS)],
    )


def test_bus_registrations_exclude_incomplete_quarter(spark):
    rows = {
        11: ["Drivkraft", "Anvendelse", "2. kvartal 2024", "3. kvartal 2024", "Total"]
    }
    rows |= {12: ["Gas", "Rute", "2", "3", "5"], 13: ["Total", "Alle", "2", "3", "5"]}
    cells = sheet("Bus", "Nyregistreringer, 01-01-2020 - 31-08-2024.xlsx", rows)
    registrations_df = bus_registrations(make_df(spark, "sheet_cells", cells))
    assert collect_rows(registrations_df) == [
        (1, date(2024, 4, 1), "Rute", "Øvrige drivmidler", 2)
    ]
