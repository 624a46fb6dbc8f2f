"""Tests for delivery gap detection against a brute-force check of each sender, series and due month."""

from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import groupby

import pytest

from fleetgauge.plans.deliveries.gaps import delivery_gaps
from fleetgauge.plans.deliveries.sql import FILE_CATALOG
from fleetgauge.plans.deliveries.store import workbook_inbox_merge
from fleetgauge.sources.editions import OutputFolder
from tests.support.compare import assert_same_rows, fetch_sql_rows
from tests.support.tables import write_tables
from tests.support.workbooks import reference_merge, workbook

pytestmark = pytest.mark.usefixtures("side_by_side")


def reference_gaps(input_dir: str, tmp_dir) -> list[tuple]:
    placeholder_cells = [
        (*file_key, "Ark", 1, 1, None) for file_key in reference_merge(input_dir)[0]
    ]
    catalog = fetch_sql_rows(
        write_tables(tmp_dir, sheet_cells=placeholder_cells), FILE_CATALOG
    )
    file_counts = Counter()
    months = defaultdict(set)
    senders = defaultdict(set)
    for sender, folder, _, kind, weight, start, end, _ in catalog:
        is_register = folder in ("Personbil", "Lastbil", "Bus") and kind != "other"
        if is_register and start and end and start <= end:
            senders[folder].add(sender)
            for index in range(
                start.year * 12 + start.month - 1, end.year * 12 + end.month
            ):
                months[folder, kind, weight].add(
                    month := date(index // 12, index % 12 + 1, 1)
                )
                file_counts[sender, folder, kind, weight, month] += 1
    rows = []
    for series, covered_months in months.items():
        due_months = sorted(covered_months)
        if series[:2] == ("Bus", "stock"):
            due_months = list({month.year: month for month in due_months}.values())
        findings = ["missing", None, None if series[0] == "Bus" else "overlap"]
        for sender in senders[series[0]]:
            finding_by_month = {
                month: findings[min(file_counts[sender, *series, month], 2)]
                for month in due_months
            }
            for finding, run in (
                (f, list(run))
                for f, run in groupby(due_months, finding_by_month.get)
                if f
            ):
                rows.append(
                    (
                        sender,
                        *series,
                        run[0],
                        run[-1],
                        finding,
                        len(run),
                        due_months[-1] in run,
                    )
                )
    return rows


def test_gaps_match_brute_force_reference(
    spark, tmp_path, medium_dir, awkward_dir, empty_dir
):
    for index, input_dir in enumerate([medium_dir, awkward_dir, empty_dir]):
        expected = reference_gaps(input_dir, tmp_path / str(index))
        assert bool(expected) == (input_dir != empty_dir)
        assert_same_rows(delivery_gaps(spark, input_dir), expected)


def test_reports_same_gaps_and_overlaps_before_and_after_inbox_merge(spark, tmp_path):
    files = [
        (1, "Personbil", "Import, 01-01-2025 - 31-03-2025.xlsx"),
        (1, "Personbil", "Import, 01-03-2025 - 31-03-2025.xlsx"),
        (2, "Personbil", "Import, 01-01-2025 - 31-01-2025.xlsx"),
        (2, "Personbil", "Import, 01-03-2025 - 28-02-2025.xlsx"),
        (1, "Bus", "Bestand 30-06-2024.xlsx"),
        (2, "Bus", "Bestand 31-12-2024.xlsx"),
        (2, "Bus", "Bestand 31.12.2024.xlsx"),
    ]
    june_file = (
        "Personbil",
        "Import, 01-06-2025 - 30-06-2025.xlsx",
        datetime(2025, 7, 1),
    )
    input_dir = write_tables(
        tmp_path / "in",
        sheet_cells=[(*file_key, "Ark", 1, 1, None) for file_key in files],
        workbook_files=[(1, *june_file, workbook(Ark=["a"])), (2, *june_file, b"")],
    )
    import_series = ("Personbil", "import", "samlet")
    output = OutputFolder(spark, f"{tmp_path}/out")
    expected = [
        (1, *import_series, date(2025, 3, 1), date(2025, 3, 1), "overlap", 1, False),
        (2, *import_series, date(2025, 2, 1), date(2025, 6, 1), "missing", 3, True),
        (
            1,
            "Bus",
            "stock",
            "samlet",
            date(2024, 12, 1),
            date(2024, 12, 1),
            "missing",
            1,
            True,
        ),
    ]
    for _ in ("raw", "merged"):
        assert_same_rows(delivery_gaps(spark, input_dir, output.path), expected)
        assert_same_rows(output.read("unreadable"), [(2, *june_file, "empty file")])
        assert_same_rows(
            output.read("undated")["sender_id", "folder", "file_name"], [files[3]]
        )
        workbook_inbox_merge(spark, input_dir, f"{input_dir}/sheet_cells")
