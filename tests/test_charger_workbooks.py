"""Tests for ingesting charger export workbooks into the table that the charger jobs read."""

import re
from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

import pytest

from fleetgauge.plans.chargers.workbooks import EXPORT_FILES, charger_workbook_extracts
from fleetgauge.sources.editions import OutputFolder
from fleetgauge.sources.tables import read_table
from tests.support.compare import assert_same_rows, collect_rows, fetch_sql_rows
from tests.support.tables import make_df, make_unreadable, write_file, write_tables
from tests.support.workbooks import grid_workbook, read_cells

pytestmark = pytest.mark.usefixtures("side_by_side")

MAIN, SUPPLEMENT = EXPORT_FILES
RAW_OUTLET_ROW = (1, "main", datetime(2024, 1, 1), None, "001", 1, None, "5")


def export(outlets: str) -> list[list[str]]:
    header = ["Sum_af_outlets", " yearmonthshort", "pwr-range", "Site id"]
    return [["Region"], header, [outlets, "45413.5", "A 0-22kW", "7"], ["99", "Total"]]


def make_delivery(file_name: str, day: int, **sheets) -> tuple:
    content = grid_workbook(**sheets) if sheets else b""
    return 3, "Ladestander", file_name, datetime(2025, 9, day), content


def row(outlets: str) -> tuple:
    return 7, "supplement", datetime(2024, 5, 1, 12), None, None, 3, "A 0-22kW", outlets


def test_loads_latest_valid_export_and_reports_rejected_input(spark, tmp_path):
    output = OutputFolder(spark, f"{tmp_path}/charger_outlets")

    def ingest(*files: tuple) -> list[tuple]:
        input_dir = write_tables(
            tmp_path, charger_outlets=[RAW_OUTLET_ROW], charger_workbooks=files
        )
        exports_df = charger_workbook_extracts(spark, input_dir, output.path)
        assert exports_df.dtypes == make_df(spark, "charger_outlets", []).dtypes
        assert_same_rows(
            read_table(spark, input_dir, "charger_outlets"),
            [RAW_OUTLET_ROW, *collect_rows(exports_df)],
        )
        return collect_rows(exports_df)

    assert ingest() == []
    latest_valid = make_delivery(
        SUPPLEMENT, 3, Export=export("12"), Arbejdsark=export("13")
    )
    ignored = [
        make_delivery(SUPPLEMENT, 2, Export=export("11")),
        make_delivery(MAIN, 1),
    ]
    ignored += [
        make_delivery(SUPPLEMENT, 4, Noter=[["x"]]),
        make_delivery("gl.xlsx", 5, Gammel=export("1")),
    ]
    assert ingest(latest_valid, latest_valid, *ignored) == [row("12")]
    assert_same_rows(
        output.read("skipped").select("sheet", "reason"),
        [
            ("Arbejdsark", "not the first sheet"),
            ("Noter", "no header, or no dated row below it"),
            ("Gammel", "not the name of an export"),
        ],
    )
    assert collect_rows(output.read("quarantine").select("file_name")) == [(MAIN,)]
    assert (
        collect_rows(output.read("undated").select("sum_af_outlets")) == [("99",)] * 2
    )
    assert ingest(ignored[0]) == ingest(latest_valid) == [row("12")]


def test_export_overwrites_only_its_own_months_without_double_counting(spark, tmp_path):
    def make_raw_row(site: int, month: int, district: int) -> tuple:
        return (
            site,
            "supplement",
            datetime(2024, month, 1),
            None,
            None,
            district,
            None,
            "20",
        )

    raw_rows = [
        make_raw_row(7, 3, 1),
        make_raw_row(7, 4, 1),
        make_raw_row(7, 5, 1),
        make_raw_row(8, 5, 3),
        make_raw_row(9, 5, 4),
    ]
    input_dir = write_tables(tmp_path, charger_outlets=raw_rows)
    output = OutputFolder(spark, f"{input_dir}/charger_outlets")

    def ingest(day: int, grid: list[list[str]]):
        inbox = [make_delivery(SUPPLEMENT, day, Export=grid)]
        write_file(tmp_path / "charger_workbooks.parquet", "charger_workbooks", inbox)
        charger_workbook_extracts(spark, input_dir, output.path)
        outlets = read_table(spark, input_dir, "charger_outlets")
        return outlets.selectExpr("site_id", "month(yearmonthshort)", "sum_af_outlets")

    unchanged = [(7, 3, "20"), (7, 4, "20"), (8, 5, "20"), (9, 5, "20")]
    assert_same_rows(ingest(1, export("12")), [*unchanged, (7, 5, "12")])
    without_sites = [
        ["YearMonthShort", "Sum af outlets"],
        ["45413", "21"],
        ["45444", "22"],
    ]
    assert_same_rows(
        ingest(2, without_sites), [*unchanged, (7, 5, "20"), (None, 6, "22")]
    )
    assert collect_rows(output.read("without_site")[["sum_af_outlets"]]) == [("21",)]
    edition = output.current()
    assert (
        len(list(Path(edition.table_path("charger_outlets")).glob("division=*"))) == 2
    )
    charger_workbook_extracts(spark, input_dir, output.path)
    assert output.current().name == edition.name


def write_raw(
    input_dir: Path, file_stem: str, site: int, district: int, outlets: str
) -> Path:
    path = input_dir / "charger_outlets.parquet" / f"{file_stem}.parquet"
    may_row = (
        site,
        "supplement",
        datetime(2024, 5, 1),
        None,
        None,
        district,
        None,
        outlets,
    )
    write_file(path, "charger_outlets", [may_row, may_row])
    return path


def merged_outlets(spark, input_dir: Path, output: OutputFolder, *files: tuple):
    write_file(input_dir / "charger_workbooks.parquet", "charger_workbooks", files)
    charger_workbook_extracts(spark, str(input_dir), output.path)
    return output.read("charger_outlets")["site_id", "sum_af_outlets"]


def test_new_delivery_does_not_read_raw_files_or_unrelated_partitions(spark, tmp_path):
    output = OutputFolder(spark, f"{tmp_path}/out")
    unrelated_file = write_raw(tmp_path, "a", site=9, district=4, outlets="9")
    merged_outlets(spark, tmp_path, output)
    make_unreadable(
        unrelated_file, *Path(output.path).glob("*/charger_outlets/*/*.parquet")
    )
    (unrelated_part,) = output.current().tables["charger_outlets"]["parts"]

    def merge_and_read_new_parts(*files: tuple):
        merged_outlets(spark, tmp_path, output, *files)
        *new_parts, oldest_part = output.current().tables["charger_outlets"]["parts"]
        assert oldest_part == unrelated_part
        return output.current().scan("charger_outlets", new_parts)[
            "site_id", "sum_af_outlets"
        ]

    overridden_file = write_raw(tmp_path, "b", site=7, district=1, outlets="20")
    assert_same_rows(merge_and_read_new_parts(), [(7, "20")] * 2)
    make_unreadable(overridden_file)
    assert_same_rows(
        merge_and_read_new_parts(make_delivery(SUPPLEMENT, 1, Export=export("12"))),
        [(7, "12")],
    )
    other_site = [["YearMonthShort", "Sum af outlets", "Site-id"], ["45413", "3", "8"]]
    restored_df = merge_and_read_new_parts(
        make_delivery(SUPPLEMENT, 2, Export=other_site)
    )
    assert_same_rows(restored_df, [(7, "20"), (7, "20"), (8, "3")])


def test_raw_files_overridden_by_export_can_be_updated_then_archived(spark, tmp_path):
    input_dir = tmp_path / "in"
    output = OutputFolder(spark, f"{tmp_path}/out")
    removed_file = write_raw(input_dir, "a", site=9, district=4, outlets="9")
    write_raw(input_dir, "b", site=7, district=1, outlets="20")
    initial_df = merged_outlets(
        spark, input_dir, output, make_delivery(SUPPLEMENT, 1, Export=export("12"))
    )
    assert_same_rows(initial_df, [(7, "12"), (9, "9"), (9, "9")])
    removed_file.unlink()
    write_raw(input_dir, "b", site=7, district=1, outlets="21")
    assert_same_rows(merged_outlets(spark, input_dir, output), [(7, "12")])
    other_site = [["YearMonthShort", "Sum af outlets", "Site-id"], ["45413", "3", "8"]]
    new_delivery = make_delivery(SUPPLEMENT, 2, Export=other_site)
    inbox_only_df = merged_outlets(
        spark, tmp_path / "only the inbox", output, new_delivery
    )
    assert_same_rows(inbox_only_df, [(7, "21"), (7, "21"), (8, "3")])


def test_sample_workbook_extracts_match_reference_reader(spark, medium_dir):
    latest_counts = {}
    versions = fetch_sql_rows(
        medium_dir, "SELECT DISTINCT * FROM charger_workbooks ORDER BY modified_at"
    )
    for sender, _, file_name, _, content in versions:
        columns = defaultdict(dict)
        for sheet_no, _, row_no, col_no, text in read_cells(content):
            if sheet_no == 1 and text.strip():
                columns[col_no][row_no] = text.strip()
        months, counts = (
            next(
                (
                    c
                    for c in columns.values()
                    if any(re.fullmatch(pattern, v) for v in c.values())
                ),
                {},
            )
            for pattern in ("(?i)yearmonthshort", "(?i)sum.af.outlets")
        )
        dated_counts = [
            counts.get(n)
            for n, text in months.items()
            if re.fullmatch(r"4\d{4}[.\d]*", text)
        ]
        if file_name in EXPORT_FILES and counts and dated_counts:
            latest_counts[sender, EXPORT_FILES[file_name]] = dated_counts
    exports_df = charger_workbook_extracts(spark, medium_dir)
    actual_df = exports_df.select("distrikt", "export_name", "sum_af_outlets")
    assert latest_counts
    assert Counter(collect_rows(actual_df)) == Counter(
        (*key, n) for key in latest_counts for n in latest_counts[key]
    )
