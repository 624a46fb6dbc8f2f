"""Tests for delimited text I/O: lossless round trips, sorted output and multi-file loads."""

import csv
import math
from datetime import datetime
from pathlib import Path
from random import Random

import pytest

from fleetgauge.functions.danish import MONTH_ABBREVIATIONS
from fleetgauge.plans.projections.files import projection_files_load
from fleetgauge.plans.rail.history import rail_punctuality_etl, rail_reliability_etl
from fleetgauge.plans.rail.rates import rail_rates_export
from fleetgauge.plans.reports.rail import rail_report
from fleetgauge.plans.reports.sql import RAIL_REPORT
from fleetgauge.sources import delimited
from fleetgauge.sources.editions import OutputFolder
from fleetgauge.sources.tables import read_table
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.tables import make_df, write_tables

pytestmark = pytest.mark.usefixtures("side_by_side")

SCHEMA = "first string, n int, x double, at timestamp_ntz, last string"
PROJECTION_HEADER = "distrikt,sektor,type_navn,underkat,drivmiddel,aar,vaerdi"


def make_adversarial_rows() -> list[tuple]:
    """Generate rows whose strings contain every delimiter, quote and line break character."""
    rng = Random(0)
    texts = [None, "", "null", "\\N", "\r\n"]
    texts += [
        "".join(rng.choices("\";,\n\r \t\\#'aø😀\0\ufeff", k=3)) for _ in range(1500)
    ]
    numbers = [None, 0.1, -1e-300, math.inf, -math.inf, math.nan]
    timestamps = [None, datetime(2018, 11, 4), datetime(1500, 1, 2, 3, 4, 5, 678901)]
    return [
        (text, n, rng.choice(numbers), rng.choice(timestamps), rng.choice(texts[:40]))
        for n, text in enumerate(texts)
    ] + [(None,) * 5]


def read_records(folder: str) -> list[dict]:
    records = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file, delimiter=";")
    return records


@pytest.mark.parametrize("dialect", [delimited.COMMA, delimited.SEMICOLON])
def test_round_trip_preserves_all_values(spark, tmp_path, dialect):
    rows = make_adversarial_rows()
    path = str(tmp_path / "table")
    delimited.write_delimited(make_df(spark, SCHEMA, rows), path, dialect)
    assert_same_rows(delimited.scan_delimited(spark, path, SCHEMA, dialect), rows)


def test_quoted_round_trip_only_converts_null_strings_to_empty(spark, tmp_path):
    rows = make_adversarial_rows()
    path = str(tmp_path / "table")
    dialect = delimited.QUOTED_SEMICOLON
    delimited.write_delimited(make_df(spark, SCHEMA, rows), path, dialect)
    expected = [(first or "", *middle, last or "") for first, *middle, last in rows]
    assert_same_rows(delimited.scan_delimited(spark, path, SCHEMA, dialect), expected)


def test_reads_spreadsheet_csv_with_bom_and_crlf(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes("\ufeffa;b\r\næ;2024-08-16 10:00:00\r\n".encode())
    schema = "a string, b timestamp_ntz"
    df = delimited.scan_delimited(
        spark, str(tmp_path / "t.csv"), schema, delimited.SEMICOLON
    )
    assert collect_rows(df) == [("æ", datetime(2024, 8, 16, 10))]


@pytest.mark.parametrize("text", ["b;a\n1;2\n", "a;b\n1;two\n"])
def test_invalid_header_or_value_raises(spark, tmp_path, text):
    (tmp_path / "t.csv").write_text(text)
    df = delimited.scan_delimited(
        spark, str(tmp_path), "a int, b int", delimited.SEMICOLON
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        df.collect()


def test_selects_files_by_suffix_and_quarantines_malformed_lines(spark, tmp_path):
    files = {
        "bestand_kf25.csv": '1,,Biler,,El,2025,1.5\n1,,Biler,,"",,Infinity\n1,,Biler,,"El ",2026,2',
        "ny, 50% [a+b]_kf25.csv/1.csv": '2,,,,"a,""b""\nc",2025,\n2,,,,El,next year,1\n3,short',
        "_kf25.csv/1.csv": "4,,,,,,",
        "bestand_kf24.csv": "1,,Biler,,El,2025,100",
        "bestand_kf25.csv.bak": "1,,Biler,,El,2025,100",
    }
    for name, lines in files.items():
        path = tmp_path / "my files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(f"{PROJECTION_HEADER}\n{lines}\n")
    output = OutputFolder(spark, str(tmp_path / "out"))
    summary_df = projection_files_load(spark, str(tmp_path / "my files"), output.path)
    expected = [("bestand", 1, 3, 1, 3, 3.5), ("ny, 50% [a+b]", 2, 1, 0, 1, None)]
    assert_same_rows(summary_df, [*expected, ("", 4, 1, 1, 0, None)])
    malformed_df = output.read("quarantine").select("malformed_line")
    assert_same_rows(malformed_df, [("2,,,,El,next year,1",), ("3,short",)])
    assert Path(output.current().table_path("datasets"), "dataset=bestand").is_dir()


VALID_LINES = "1,,Biler,,El,2025,1\n" * 100
UNCLOSED_QUOTE_LINE = '1,,"Biler,,El,2025,1\n'


@pytest.mark.parametrize(
    "text",
    [
        f"aar,sektor,type_navn,underkat,drivmiddel,distrikt,vaerdi\n{VALID_LINES}",
        f"{PROJECTION_HEADER}\n{UNCLOSED_QUOTE_LINE}{VALID_LINES}",
        f"{PROJECTION_HEADER}\n{UNCLOSED_QUOTE_LINE}{VALID_LINES * 1000}",
        f"{PROJECTION_HEADER}\n{UNCLOSED_QUOTE_LINE}{VALID_LINES}{UNCLOSED_QUOTE_LINE}",
    ],
    ids=[
        "swapped header",
        "stray quote",
        "stray quote in a long file",
        "two stray quotes",
    ],
)
def test_invalid_header_or_quoting_fails_without_publishing(spark, tmp_path, text):
    (tmp_path / "salg_kf25.csv").write_text(text)
    with pytest.raises(
        Exception, match="header does not conform|unclosed quote|Unescaped quote"
    ):
        projection_files_load(spark, str(tmp_path), str(tmp_path / "out"))
    assert not OutputFolder(spark, str(tmp_path / "out")).has_edition()


def test_single_line_mode_splits_file_and_quarantines_only_malformed_line(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    (tmp_path / "salg_kf25.csv").write_text(
        f"{PROJECTION_HEADER}\n{UNCLOSED_QUOTE_LINE}{VALID_LINES * 2}"
    )
    output = OutputFolder(session, str(tmp_path / "out"))
    summary_df = projection_files_load(
        session, str(tmp_path), output.path, line_breaks=False
    )
    assert collect_rows(summary_df.select("row_count")) == [(200,)]
    assert collect_rows(output.read("quarantine")) == [
        ("salg", UNCLOSED_QUOTE_LINE.strip())
    ]
    assert len(output.read("datasets").inputFiles()) > 3


def test_loads_files_hidden_by_spark_but_skips_marker_files(spark, tmp_path):
    data_files = ["a_kf25.csv", "_b 5%_kf25.csv", ".c_kf25.csv", "_d_kf25.csv/1.csv"]
    data_files += [
        f"e_kf25.csv/{name}.csv" for name in ("1", "_2", "more/3", "more/_2")
    ]
    for name in [
        *data_files,
        "e_kf25.csv/_SUCCESS",
        "e_kf25.csv/_temporary/_4.csv",
        "_b_kf24.csv",
    ]:
        (path := tmp_path / "my files" / name).parent.mkdir(parents=True, exist_ok=True)
        path.write_text(f"{PROJECTION_HEADER}\n1,,,,El,2030,1\n")
    summary_df = projection_files_load(spark, f"{tmp_path}/my files")[
        "dataset", "row_count"
    ]
    assert_same_rows(
        summary_df, [("a", 1), ("_b 5%", 1), (".c", 1), ("_d", 1), ("e", 4)]
    )


def test_rail_report_publishes_download_table_as_sorted_csv(spark, tmp_path):
    def make_rate(
        series: str, metric: str, year: int, month: str, pct: float | None
    ) -> tuple:
        return 1, "punktlighed", series, metric, year, month, pct

    mainline = "fjern_og_regionaltog"
    actual = "Kundepunktlighed"
    target = "Kontraktkrav"
    rates = [
        make_rate(mainline, actual, 2025, "feb", 81.25),
        make_rate(mainline, actual, 2025, "jan", 79.0),
    ]
    rates += [
        make_rate(mainline, actual, 2024, "okt", 70.0),
        make_rate(mainline, target, 2025, "jan", 75.0),
    ]
    rates += [
        make_rate(mainline, target, 2025, "feb", None),
        make_rate("s_tog", actual, 2025, "jan", 95.0),
    ]
    output = OutputFolder(spark, f"{tmp_path}/out")
    rail_report(spark, write_tables(tmp_path / "in", rail_rates=rates), output.path)
    (csv_path,) = Path(output.current().table_path("Figur 1")).glob("*.csv")
    assert csv_path.read_text().splitlines() == [
        "operator_id;type;aar;maaned;pct;tog_type;aar_md",
        f"1;{target};2025;jan;75.0;{mainline};jan 2025",
        f"1;{actual};2024;okt;70.0;{mainline};okt 2024",
        f"1;{actual};2025;jan;79.0;{mainline};jan 2025",
        f"1;{actual};2025;feb;81.25;{mainline};feb 2025",
    ]


def test_load_returns_empty_result_when_no_files_match(spark, tmp_path):
    assert projection_files_load(spark, str(tmp_path)).isEmpty()


def test_export_is_sorted_by_operator_and_line_number(spark, tmp_path, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rail_rates_export(session, awkward_dir, str(tmp_path))
    records = read_records(
        OutputFolder(spark, str(tmp_path)).current().table_path("punctuality")
    )
    sort_keys = [
        (int(record["operator_id"]), int(record["line_no"])) for record in records
    ]
    assert sort_keys and sort_keys == sorted(set(sort_keys))


@pytest.mark.parametrize(
    ("job", "table", "series"),
    [
        (rail_punctuality_etl, "punctuality", ["tog_type", "type_navn"]),
        (rail_reliability_etl, "reliability", ["type_navn"]),
    ],
)
def test_history_tables_sort_year_to_date_last(
    spark, tmp_path, small_dir, job, table, series
):
    job(spark, small_dir, str(tmp_path))
    records = read_records(
        OutputFolder(spark, str(tmp_path)).current().table_path(table)
    )
    months = [*MONTH_ABBREVIATIONS, "aar_til_dato"]
    sort_keys = [
        [
            *(record[name] for name in ("sender_id", *series, "aar")),
            months.index(record["maaned"]),
        ]
        for record in records
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_rail_report_accepts_rates_as_csv(spark, tmp_path, awkward_dir):
    rates_df = read_table(spark, awkward_dir, "rail_rates")
    delimited.write_delimited(
        rates_df, str(tmp_path / "rail_rates.csv"), delimited.SEMICOLON
    )
    assert (
        assert_matches_sql(rail_report(spark, str(tmp_path)), awkward_dir, RAIL_REPORT)
        > 0
    )
