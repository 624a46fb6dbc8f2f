"""Tests for workbook decoding and inbox merging. The corrupt files are synthetic."""

import os
import tracemalloc
from datetime import UTC, datetime
from random import Random

import pyarrow as pa
import pytest

from fleetgauge.plans.deliveries.inbox import workbook_decode
from fleetgauge.plans.deliveries.store import workbook_inbox_merge
from fleetgauge.sources import xlsx
from fleetgauge.sources.editions import OutputFolder
from fleetgauge.sources.tables import UnmergedInputError, read_table
from tests.support.compare import assert_same_rows, collect_rows, fetch_sql_rows
from tests.support.tables import sheet, write_tables
from tests.support.workbooks import (
    decode_inbox,
    grid_workbook,
    reference_merge,
    workbook,
    workbook_from_xml,
    zip_parts,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def input_dir(request) -> str:
    return request.getfixturevalue(request.param)


def decode_cells(rows_xml: str, shared_strings: str = "") -> list[tuple]:
    decoded = xlsx.decode_workbook(workbook_from_xml({"Ark": rows_xml}, shared_strings))
    return [row[2:5] for row in decoded]


def test_decodes_stored_value_for_each_cell_type():
    shared_strings = (
        '<si><r><t xml:space="preserve"> a &amp;</t></r><r><rPr/><t>b\nc</t></r>'
    )
    shared_strings += "<rPh><t>phonetic</t></rPh></si><si><t/></si>"
    rows_xml = """<row r="2">
        <c r="A2" t="s"><v>0</v></c><c r="B2" t="s"><v>1</v></c><c r="C2"><v>82.50</v></c>
        <c r="D2"><f>1+1</f><v>2</v></c><c r="E2" t="e"><v>#DIV/0!</v></c><c r="F2"/>
        <c r="G2"><f>A1</f></c><c r="AA2" t="inlineStr"><is><r><t>æ</t></r><r><t>ø</t></r></is></c>
    </row>"""
    expected = [
        (2, 1, " a &b\nc"),
        (2, 3, "82.50"),
        (2, 4, "2"),
        (2, 5, "#DIV/0!"),
        (2, 27, "æø"),
    ]
    assert decode_cells(rows_xml, shared_strings) == expected


def test_decodes_character_escapes():
    text = "a_x000D_b _x005F_x0041_ _xD83D__xDE00_"
    assert decode_cells(f'<row><c t="str"><v>{text}</v></c></row>') == [
        (1, 1, "a\rb _x0041_ 😀")
    ]


def test_infers_missing_cell_reference_from_previous_position():
    rows_xml = '<row r="3"><c r="B3"/><c><v>1</v></c></row><row><c><v>2</v></c></row>'
    assert decode_cells(rows_xml) == [(3, 3, "1"), (4, 1, "2")]


def test_sheets_are_numbered_in_workbook_order():
    decoded = xlsx.decode_workbook(workbook(Z=["z"], Tom=[], A=["a"]))
    assert [row[:2] for row in decoded] == [(1, "Z"), (3, "A")]


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        (None, "no content"),
        (b"", "empty file"),
        (b"lock file", "not a workbook"),
        (workbook(A=["a"])[:-30], "damaged workbook"),
        (zip_parts({"letter.txt": "hello"}), "damaged workbook"),
        (
            workbook_from_xml({"A": "<row><c><v>1</v></c></row>", "B": "<row>"}),
            "damaged workbook",
        ),
        (
            workbook_from_xml({"A": '<row><c t="s"><v>5</v></c></row>'}),
            "damaged workbook",
        ),
        (workbook_from_xml({"A": '<row r="99999999999"/>'}), "damaged workbook"),
        (workbook(A=[""]), "no cell holds a value"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_unreadable_file_yields_single_error_row(content, reason):
    ((*cell_fields, actual_reason),) = xlsx.decode_workbook(content)
    assert cell_fields == [None] * 5 and actual_reason.startswith(reason)


def test_single_byte_corruption_does_not_raise():
    rng = Random(0)
    content = workbook(A=["a", "b"], B=["c"])
    for offset in range(len(content)):
        corrupted = content[:offset] + rng.randbytes(1) + content[offset + 1 :]
        assert xlsx.decode_workbook(corrupted)


def test_decode_batches_respects_batch_size(monkeypatch):
    monkeypatch.setattr(xlsx, "ROWS_PER_BATCH", 3)
    input_batch = pa.record_batch(
        {"id": [1, 2, 3], "file_bytes": [workbook(A=["a", "b"])] * 3}
    )
    assert [b["id"].to_pylist() for b in xlsx.decode_batches([input_batch])] == [
        [1, 1, 2],
        [2, 3, 3],
    ]


def test_large_workbook_is_streamed_and_rejected_on_late_corruption(monkeypatch):
    monkeypatch.setattr(xlsx, "ROWS_PER_BATCH", 100)
    content = grid_workbook(A=[[f"{n:0200}" for n in range(100)]] * 300)
    tracemalloc.start()
    cell_count = sum(1 for _ in xlsx.decode_workbook(content))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert cell_count == 30_000 and peak_bytes < 30_000 * 200 / 4
    corrupted = workbook_from_xml(
        {"A": "<row><c><v>1</v></c></row>" * 500, "B": "<row>"}
    )
    assert [row[0] for row in xlsx.decode_workbook(corrupted)] == [None]


def test_decoded_inbox_matches_reference_reader(spark, tmp_path, input_dir):
    inbox = decode_inbox(input_dir)
    cells_df = workbook_decode(spark, input_dir, str(tmp_path))
    assert_same_rows(
        cells_df, [(*version, *cell) for version in inbox for cell in inbox[version]]
    )
    quarantine_df = OutputFolder(spark, str(tmp_path)).read("quarantine").drop("reason")
    assert_same_rows(
        quarantine_df, [version for version in inbox if not inbox[version]]
    )


def test_every_file_in_directory_tree_is_decoded_or_quarantined(spark, tmp_path):
    mtime = datetime(2025, 9, 1, 12, 30)
    output = OutputFolder(spark, str(tmp_path / "out"))
    valid_files = {
        "17/Tog/2024/Data, 50% + 05 2024.xlsx": (
            17,
            "Tog/2024",
            "Data, 50% + 05 2024.xlsx",
        ),
        "17/_ny/_ok.xlsx": (17, "_ny", "_ok.xlsx"),
        "Bus/.Å.XLSX": (0, "Bus", ".Å.XLSX"),
        "5": (0, "", "5"),
    }
    contents = dict.fromkeys(valid_files, workbook(Ark=["a"])) | {
        "17/tom.xlsx": b"",
        "x.txt": b"hej",
    }
    for name, content in contents.items():
        path = tmp_path / "my input" / "workbook_files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (0, mtime.replace(tzinfo=UTC).timestamp()))
    for input_dir in (f"{tmp_path}/my input", f"file://{tmp_path}/my input"):
        cells_df = workbook_decode(spark, input_dir, output.path)
        assert_same_rows(
            cells_df, [(*f, mtime, 1, "Ark", 1, 1, "a") for f in valid_files.values()]
        )
        reasons = collect_rows(
            output.read("quarantine").selectExpr("file_name", "left(reason, 10)")
        )
        assert_same_rows(reasons, [("tom.xlsx", "empty file"), ("x.txt", "not a work")])


def test_merge_replaces_entire_file_with_latest_readable_version(
    spark, tmp_path, input_dir
):
    merged, actions = reference_merge(input_dir)
    expected = []
    for file_key, cells in merged.items():
        non_empty = [(name, text) for name, _, _, text in cells if text]
        stats = (
            len({name for name, _ in non_empty}),
            len(non_empty),
            sum(len(text) for _, text in non_empty),
        )
        expected.append((*file_key, actions[file_key], *stats))
    assert_same_rows(workbook_inbox_merge(spark, input_dir, str(tmp_path)), expected)
    store_df = OutputFolder(spark, str(tmp_path)).read("sheet_cells")
    assert_same_rows(
        store_df,
        [(*file_key, *cell) for file_key in merged for cell in merged[file_key]],
    )


def test_merge_is_idempotent(spark, tmp_path, awkward_dir):
    output = OutputFolder(spark, str(tmp_path / "out"))
    workbook_inbox_merge(spark, awkward_dir, output.path)
    first_run_rows = collect_rows(output.read("sheet_cells"))
    inbox = fetch_sql_rows(awkward_dir, "FROM workbook_files")
    rerun_input_dir = write_tables(
        tmp_path / "in", sheet_cells=first_run_rows, workbook_files=inbox
    )
    workbook_inbox_merge(spark, rerun_input_dir, output.path)
    assert_same_rows(output.read("sheet_cells"), first_run_rows)


def test_merge_ignores_late_arriving_older_version(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path / "out"))

    def merge_delivery(day: int, *cell_values: str) -> list[tuple]:
        delivery = (
            1,
            "Bus",
            "a.xlsx",
            datetime(2025, 9, day),
            workbook(Ark=cell_values),
        )
        input_dir = write_tables(tmp_path / "in", workbook_files=[delivery])
        return collect_rows(
            workbook_inbox_merge(spark, input_dir, output.path)["action", "cells"]
        )

    assert merge_delivery(2, "a", "b") == merge_delivery(1, "old") == [("added", 2)]
    assert merge_delivery(3, "new") == [("added", 1)]


def test_merge_ingests_new_raw_cells_and_preserves_previous_updates(spark, tmp_path):
    delivery = (1, "Bus", "a.xlsx", datetime(2025, 9, 1), workbook(Ark=["corrected"]))
    raw_cells = sheet("Bus", "a.xlsx", {1: ["raw"]})
    input_dir = write_tables(tmp_path, sheet_cells=raw_cells, workbook_files=[delivery])
    workbook_inbox_merge(spark, input_dir, f"{input_dir}/sheet_cells")
    write_tables(
        tmp_path, sheet_cells=raw_cells + sheet("Bus", "b.xlsx", {1: ["later"]})
    )
    with pytest.raises(UnmergedInputError):
        read_table(spark, input_dir, "sheet_cells")
    workbook_inbox_merge(spark, input_dir, f"{input_dir}/sheet_cells")
    merged_df = read_table(spark, input_dir, "sheet_cells")
    assert_same_rows(merged_df.select("cell"), [("corrected",), ("later",)])
