"""Tests for streaming queries across restarts, checked against batch results and worked examples."""

import os
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest

from fleetgauge.plans.registrations.sql import fuel_mix_sql
from fleetgauge.plans.sql import is_valid_month_code
from fleetgauge.sources.editions import OutputFolder
from fleetgauge.streaming import chargers, cubes, inbox, rail
from fleetgauge.streaming.drops import read_file_stream
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)
from tests.support.tables import CODEBOOK, cube_row, make_df, write_file
from tests.support.workbooks import decode_inbox, reference_inbox_status

pytestmark = pytest.mark.usefixtures("side_by_side")


class StreamHarness:
    """Feeds input files to a streaming query, restarting it from its checkpoint for each file."""

    def __init__(self, spark, folder: Path, table: str, start):
        self.spark = spark
        self.table = table
        self.start = start
        self.drops = folder / "drops"
        self.output = str(folder / "output")

    def deliver(self, rows: list[tuple]) -> None:
        write_file(
            self.drops / f"{len(list(self.drops.glob('*')))}.parquet", self.table, rows
        )
        self.resume()

    def resume(self) -> None:
        stream_df = read_file_stream(self.spark, str(self.drops), self.table)
        self.start(stream_df, output_dir=self.output).awaitTermination()

    def deliver_and_crash(self, rows: list[tuple]) -> None:
        """Process the rows, then delete the published batch's commit log entry to force a replay."""
        self.deliver(rows)
        last_batch_id = OutputFolder(self.spark, self.output).current().number
        for commit_file in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            Path(self.output, "progress", "commits", commit_file).unlink()
        self.resume()
        assert (
            len(
                list(
                    Path(self.output).glob(
                        f"edition-{last_batch_id:08}-*/_manifest.json"
                    )
                )
            )
            == 2
        )


def day(day_of_month: int) -> datetime:
    return datetime(2025, 1, day_of_month)


@pytest.mark.parametrize(
    ("table", "start"),
    [
        ("stock_cube", cubes.start_latest_stock),
        ("cube_revisions", cubes.start_revision_upsert),
        ("workbook_files", inbox.start_workbook_inbox),
        ("rail_rates", rail.start_breach_alerts),
    ],
)
def test_streams_use_rocksdb_state_store_by_default(spark, tmp_path, table, start):
    write_file(tmp_path / "drops" / "0.parquet", table, [])
    stream_df = read_file_stream(spark.newSession(), str(tmp_path / "drops"), table)
    query = start(stream_df, str(tmp_path / "output"))
    query.awaitTermination()
    assert all(
        "rocksdbSstFileSize" in op.customMetrics
        for op in query.lastProgress.stateOperators
    )


def test_registration_mix_matches_batch_result(spark, tmp_path, awkward_dir):
    start = partial(
        cubes.start_registration_mix, codebook=make_df(spark, "codebook", CODEBOOK)
    )
    harness = StreamHarness(spark, tmp_path, "registration_cube", start)
    rows = fetch_sql_rows(awkward_dir, "FROM registration_cube")
    harness.deliver([row for row in rows[::2] if row[5] < "2024M07"])
    harness.deliver_and_crash(rows[1::2])
    harness.deliver(rows[::2])
    national_mix_sql = (
        f"SELECT * EXCLUDE (omraade, label) FROM ({fuel_mix_sql('NULL')})"
    )
    published_df = cubes.read_registration_mix(spark, harness.output)
    assert assert_matches_sql(published_df, awkward_dir, national_mix_sql) > 0


def test_latest_stock_is_selected_by_month_not_arrival_order(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "stock_cube", cubes.start_latest_stock)

    def collect_latest_stock() -> list[tuple]:
        stock_df = cubes.read_latest_stock(spark, harness.output)
        return sorted(
            collect_rows(
                stock_df.select("distrikt", "period", "vehicles", "net_change")
            )
        )

    unchanged_row = (2, date(2020, 1, 1), 1, None)
    other_district_row = cube_row("2020M01", 1, distrikt=2)
    harness.deliver(
        [cube_row("2025M01", 9), cube_row("2024M10", 2), other_district_row]
    )
    assert collect_latest_stock() == [(1, date(2025, 1, 1), 9, None), unchanged_row]
    invalid_rows = [cube_row("2025M02", None), cube_row("2099", 1)]
    harness.deliver_and_crash([cube_row("2024M12", 5), *invalid_rows])
    assert collect_latest_stock() == [(1, date(2025, 1, 1), 9, 4), unchanged_row]
    harness.deliver([cube_row("2025M03", 20), cube_row("2025M01", 9)])
    assert collect_latest_stock() == [(1, date(2025, 3, 1), 20, None), unchanged_row]


def test_revision_upsert_keeps_latest_version_of_each_cell(
    spark, tmp_path, awkward_dir
):
    harness = StreamHarness(
        spark, tmp_path, "cube_revisions", cubes.start_revision_upsert
    )
    rows = fetch_sql_rows(awkward_dir, "FROM cube_revisions")
    harness.deliver(rows[::2])
    harness.deliver_and_crash(rows[1::2] + rows[:30])
    latest_sql = f"""
        SELECT distrikt, biltype, brug, driv, tid,
            first(indhold ORDER BY hentet DESC, indhold DESC NULLS LAST), max(hentet), count(*)
        FROM (SELECT DISTINCT * FROM cube_revisions) WHERE {is_valid_month_code("tid")} GROUP BY ALL"""
    assert_same_rows(
        cubes.read_revised_cells(spark, harness.output),
        fetch_sql_rows(awkward_dir, latest_sql),
    )
    quarantine_df = OutputFolder(spark, harness.output).read("quarantine")
    columns = ", ".join(quarantine_df.drop("reason").columns)
    rejected_sql = f"SELECT DISTINCT {columns} FROM cube_revisions WHERE NOT {is_valid_month_code('tid')}"
    assert (
        assert_matches_sql(quarantine_df.drop("reason"), awkward_dir, rejected_sql) > 0
    )


def test_revision_batch_reads_only_matching_history_partitions(spark, tmp_path):
    duplicate_rows = [cube_row("2024M05", None), cube_row("2024M13", 3)]
    harness = StreamHarness(
        spark, tmp_path, "cube_revisions", cubes.start_revision_upsert
    )
    harness.deliver([cube_row("2024M04", 1), cube_row("2024M05", 2), *duplicate_rows])
    harness.deliver(duplicate_rows)
    second_edition, first_edition = OutputFolder(spark, harness.output).editions()
    assert (
        second_edition.read("versions").count(),
        second_edition.read("quarantine").count(),
    ) == (4, 1)

    previous_versions_df = cubes.read_previous_versions(
        first_edition, second_edition.read("arrived")
    )
    expected = [("2024M05", 2), ("2024M05", None), ("2024M13", 3)]
    assert_same_rows(previous_versions_df.select("tid", "indhold"), expected)
    scanned_dirs = {
        Path(file).parent.name for file in previous_versions_df.inputFiles()
    }
    assert scanned_dirs == {"arrived", "division=2024M05", "division=undated"}


def test_only_newer_month_triggers_refresh(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "stock_cube", cubes.start_refresh_triggers)
    first_batch = [
        ("2024M01", 1),
        ("2024M02", 1),
        ("2024M04", 2),
        ("2024M03", 3),
        ("2099M13", 3),
    ]
    second_batch = [("2024M04", 4), ("2024M03", 4), ("2024M05", 5), ("2024M05", 6)]
    harness.deliver(
        [cube_row(tid, None, fetched=day(fetch_day)) for tid, fetch_day in first_batch]
    )
    harness.deliver_and_crash(
        [cube_row(tid, 1, fetched=day(fetch_day)) for tid, fetch_day in second_batch]
    )
    expected = [
        (1, "2024M02", day(1), None),
        (1, "2024M04", day(2), "2024M02"),
        (1, "2024M05", day(5), "2024M04"),
    ]
    assert_same_rows(cubes.read_refresh_triggers(spark, harness.output), expected)
    assert_same_rows(OutputFolder(spark, harness.output).read("triggers"), expected)


@pytest.mark.parametrize("batch_bytes", [None, 1])
def test_batch_size_does_not_affect_refresh_triggers(spark, tmp_path, batch_bytes):
    input_dir = tmp_path / "drops"
    output_dir = str(tmp_path / "output")
    for i, (tid, fetch_day) in enumerate(
        [("2024M01", 2), ("2024M02", 2), ("2023M12", 1)]
    ):
        write_file(
            input_dir / f"{i}.parquet",
            "stock_cube",
            [cube_row(tid, 1, fetched=day(fetch_day))],
        )
        os.utime(input_dir / f"{i}.parquet", (0, 1000 + i))
    stream_df = read_file_stream(spark, str(input_dir), "stock_cube", batch_bytes)
    cubes.start_refresh_triggers(stream_df, output_dir).awaitTermination()
    assert OutputFolder(spark, output_dir).current().number == (2 if batch_bytes else 0)
    expected = [(1, "2023M12", day(1), None), (1, "2024M02", day(2), "2023M12")]
    assert_same_rows(cubes.read_refresh_triggers(spark, output_dir), expected)


def test_each_delivery_is_decoded_and_counted_once(spark, tmp_path, awkward_dir):
    harness = StreamHarness(
        spark, tmp_path, "workbook_files", inbox.start_workbook_inbox
    )
    rows = fetch_sql_rows(awkward_dir, "FROM workbook_files")
    versions = decode_inbox(awkward_dir)
    harness.deliver(rows[::2])
    harness.deliver_and_crash(rows)
    harness.deliver(rows[:3])
    assert_same_rows(
        inbox.read_inbox_status(spark, harness.output), reference_inbox_status(versions)
    )
    output = OutputFolder(spark, harness.output)
    expected_cells = [
        (*version, *cell) for version in versions for cell in versions[version]
    ]
    assert_same_rows(output.read("cells"), expected_cells)
    unreadable_versions = [version for version in versions if not versions[version]]
    assert_same_rows(output.read("quarantine").drop("reason"), unreadable_versions)


def test_main_export_supersedes_supplementary_outlets_for_covered_months(
    spark, tmp_path
):
    def make_outlet_row(
        export: str, month: int, count: str, area: str = "001"
    ) -> tuple:
        return 1, export, datetime(2025, month, 9), None, area, 1, None, count

    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    harness = StreamHarness(
        spark, tmp_path, "charger_outlets", chargers.start_charger_totals
    )
    harness.deliver(
        [make_outlet_row("supplement", 1, "4"), make_outlet_row("supplement", 2, "5")]
        * 2
    )
    assert_same_rows(
        chargers.read_charger_totals(spark, harness.output),
        [
            ("001", january, "supplement", 8, None),
            ("001", february, "supplement", 10, 2),
        ],
    )
    harness.deliver_and_crash([make_outlet_row("main", 1, "7", area="002")])
    assert_same_rows(
        chargers.read_charger_totals(spark, harness.output),
        [("002", january, "main", 7, None), ("001", february, "supplement", 10, None)],
    )


def test_breach_alert_requires_actual_and_target_and_can_be_retracted(spark, tmp_path):
    def make_rate_row(metric: str, month: str, value: float) -> tuple:
        return 1, "punktlighed", "s_tog", metric, 2025, month, value

    make_actual = partial(make_rate_row, "Kundepunktlighed")
    make_target = partial(make_rate_row, "Kontraktkrav")
    harness = StreamHarness(spark, tmp_path, "rail_rates", rail.start_breach_alerts)

    def collect_alerts() -> list[tuple]:
        alerts_df = rail.read_breach_alerts(spark, harness.output)
        return sorted(collect_rows(alerts_df.select("month_no", "pct", "target_pct")))

    harness.deliver([make_actual("jan", 70.0), make_target("feb", 75.0)])
    assert collect_alerts() == []
    harness.deliver(
        [
            make_target("jan", 75.0),
            make_actual("feb", 74.0),
            make_actual("feb", float("nan")),
        ]
    )
    assert collect_alerts() == [(1, 70.0, 75.0), (2, 74.0, 75.0)]
    harness.deliver_and_crash([make_actual("jan", 75.0), make_actual("feb", 60.0)])
    assert collect_alerts() == [(2, 74.0, 75.0)]
