"""Tests for the merged workbook cell store: incremental decoding, rewriting and normalization."""

from datetime import datetime
from pathlib import Path

import pytest

from fleetgauge.jobs import JOBS
from fleetgauge.plans.deliveries.catalog import REGISTER_FOLDERS
from fleetgauge.plans.deliveries.registers import Registers
from fleetgauge.plans.deliveries.store import merge_inbox, workbook_inbox_merge
from fleetgauge.sources.editions import OutputFolder
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)
from tests.support.statements import get_sql_statement
from tests.support.tables import make_unreadable, sheet, write_file, write_tables
from tests.support.workbooks import reference_merge, workbook

pytestmark = pytest.mark.usefixtures("side_by_side")

JOBS_WITHOUT_CELLS = (
    "file_catalog",
    "used_import_extracts",
    "truck_extracts",
    "truck_total_check",
    "bus_stock_extracts",
    "bus_registration_extracts",
)


def make_delivery(file_name: str, day: int, text: str | None) -> tuple:
    return 1, "Bus", file_name, datetime(2025, 9, day), text and workbook(Ark=[text])


def list_written_partitions(edition, table: str) -> list[Path]:
    return list(Path(edition.table_path(table)).glob("division=*"))


def test_new_delivery_rewrites_one_partition_and_redelivery_rewrites_none(
    spark, tmp_path
):
    output = OutputFolder(spark, f"{tmp_path}/out")
    inbox = tmp_path / "workbook_files.parquet"
    cells = [
        cell for n in range(40) for cell in sheet("Bus", f"{n}.xlsx", {1: ["raw"]})
    ]
    first_batch = [make_delivery("1.xlsx", 1, "a"), make_delivery("2.xlsx", 1, None)]
    new_delivery = make_delivery("7.xlsx", 2, "b")
    write_file(tmp_path / "sheet_cells.parquet", "sheet_cells", cells)
    write_file(inbox / "1.parquet", "workbook_files", first_batch)
    assert (
        len(list_written_partitions(merge_inbox(output, str(tmp_path)), "sheet_cells"))
        > 10
    )

    make_unreadable(tmp_path / "sheet_cells.parquet", inbox / "1.parquet")
    write_file(inbox / "2.parquet", "workbook_files", [*first_batch, new_delivery])
    edition = merge_inbox(output, str(tmp_path))
    assert (
        len(list_written_partitions(edition, "sheet_cells"))
        == len(list_written_partitions(edition, "files"))
        == 1
    )
    for table in ("cells", "accepted", "tidied"):
        assert collect_rows(edition.read(table)[["file_name"]]) == [("7.xlsx",)]
    assert merge_inbox(output, str(tmp_path)).name == edition.name

    write_file(inbox / "3.parquet", "workbook_files", [*first_batch, new_delivery])
    rerun_edition = merge_inbox(output, str(tmp_path))
    assert not any(
        list_written_partitions(rerun_edition, table) for table in rerun_edition.tables
    )
    assert_same_rows(
        rerun_edition.read("sheet_cells")[["cell"]], [("a",), ("b",), *[("raw",)] * 38]
    )
    assert collect_rows(rerun_edition.read("quarantine")[["file_name"]]) == [
        ("2.xlsx",)
    ]


def test_stored_counts_and_files_match_full_recompute_without_reading_cells(
    spark, tmp_path, medium_dir
):
    cells, inbox = (
        fetch_sql_rows(medium_dir, f"FROM {t}")
        for t in ("sheet_cells", "workbook_files")
    )
    input_dir = write_tables(
        tmp_path / "in", sheet_cells=cells, workbook_files=inbox[::2]
    )
    workbook_inbox_merge(spark, input_dir, f"{input_dir}/sheet_cells")
    write_file(
        tmp_path / "in" / "workbook_files.parquet", "workbook_files", inbox[1::2]
    )
    files_df = workbook_inbox_merge(spark, input_dir, f"{input_dir}/sheet_cells")
    normalized_df = OutputFolder(spark, f"{input_dir}/sheet_cells").read("tidied")
    assert 0 < normalized_df.count() <= len(inbox[1::2]) < files_df.count() / 10
    make_unreadable(*tmp_path.glob("in/sheet_cells/*/sheet_cells/*/*.parquet"))

    merged = [
        (*key, *cell)
        for key, file_cells in reference_merge(medium_dir)[0].items()
        for cell in file_cells
    ]
    reference_dir = write_tables(tmp_path / "by hand", sheet_cells=merged)
    stored = Registers.of(spark, input_dir)
    recomputed = Registers.of(spark, reference_dir)
    for table in ("import_flow", "truck_counts", "bus_stock", "bus_registrations"):
        assert (expected := collect_rows(getattr(recomputed, table)()))
        assert_same_rows(getattr(stored, table)(), expected)
    for folder in REGISTER_FOLDERS:
        assert_same_rows(
            stored.skipped(folder), collect_rows(recomputed.skipped(folder))
        )
    for job in JOBS_WITHOUT_CELLS:
        assert (
            assert_matches_sql(
                JOBS[job](spark, input_dir), reference_dir, get_sql_statement(job)
            )
            > 0
        )


def test_merges_workbook_split_across_independently_updated_raw_files(spark, tmp_path):
    output = OutputFolder(spark, f"{tmp_path}/out")
    raw_dir = tmp_path / "sheet_cells.parquet"
    unchanged = sheet("Bus", "same.xlsx", {1: ["same"]})
    deleted = sheet("Bus", "x.xlsx", {1: ["x"]})
    write_file(tmp_path / "workbook_files.parquet", "workbook_files", [])
    top_cell, bottom_cell = sheet("Bus", "a.xlsx", {1: ["top"], 2: ["old"]})
    write_file(raw_dir / "1.parquet", "sheet_cells", [top_cell])
    write_file(
        raw_dir / "2.parquet", "sheet_cells", [bottom_cell, *unchanged, *deleted]
    )
    merge_inbox(output, str(tmp_path))
    make_unreadable(raw_dir / "1.parquet")
    write_file(
        raw_dir / "2.parquet",
        "sheet_cells",
        sheet("Bus", "a.xlsx", {2: ["new"]}) + unchanged,
    )
    edition = merge_inbox(output, str(tmp_path))
    assert_same_rows(
        edition.read("sheet_cells")[["cell"]], [("top",), ("new",), ("same",)]
    )
    assert_same_rows(
        edition.read("files")["file_name", "cells"], [("a.xlsx", 2), ("same.xlsx", 1)]
    )
    assert collect_rows(edition.read("tidied")[["file_name"]]) == [("a.xlsx",)]


def test_detects_change_in_workbook_duplicated_across_raw_files(spark, tmp_path):
    output = OutputFolder(spark, f"{tmp_path}/out")
    raw_dir = tmp_path / "sheet_cells.parquet"
    write_file(tmp_path / "workbook_files.parquet", "workbook_files", [])
    for text in ("old", "new"):
        for file_name in ("1.parquet", "2.parquet"):
            write_file(
                raw_dir / file_name, "sheet_cells", sheet("Bus", "a.xlsx", {1: [text]})
            )
        normalized_df = merge_inbox(output, str(tmp_path)).read("tidied")
        assert collect_rows(normalized_df[["file_name"]]) == [("a.xlsx",)]


def test_reads_only_new_files_from_directory_tree(spark, tmp_path):
    output = OutputFolder(spark, f"{tmp_path}/out")
    bus_dir = tmp_path / "workbook_files" / "1" / "Bus"
    write_file(tmp_path / "sheet_cells.parquet", "sheet_cells", [])
    bus_dir.mkdir(parents=True)
    for name in "ab":
        (bus_dir / name).write_bytes(workbook(Ark=[name]))
        edition = merge_inbox(output, str(tmp_path))
        make_unreadable(bus_dir / name)
    assert_same_rows(edition.read("sheet_cells")[["cell"]], [("a",), ("b",)])
    assert edition.read("quarantine").isEmpty()
    assert merge_inbox(output, str(tmp_path)).name == edition.name


def test_workbooks_merged_by_another_job_propagate_to_separate_store_once(
    spark, tmp_path
):
    removed = make_delivery("left.xlsx", 1, "a")
    retained = make_delivery("stayed.xlsx", 1, "b")
    cells = sheet("Bus", "left.xlsx", {1: ["raw", "raw"]})
    input_dir = write_tables(
        tmp_path / "in", sheet_cells=cells, workbook_files=[removed, retained]
    )
    workbook_inbox_merge(spark, input_dir, f"{input_dir}/sheet_cells")
    write_file(tmp_path / "in" / "workbook_files.parquet", "workbook_files", [retained])
    files_df = workbook_inbox_merge(spark, input_dir, f"{tmp_path}/out")
    expected = [("left.xlsx", "replaced", 1), ("stayed.xlsx", "added", 1)]
    assert_same_rows(files_df["file_name", "action", "cells"], expected)
