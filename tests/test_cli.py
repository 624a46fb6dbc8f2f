"""End-to-end CLI tests, from argument parsing to published tables."""

import re
from datetime import datetime
from pathlib import Path

import pytest

from fleetgauge import cli
from fleetgauge.jobs import JOBS
from fleetgauge.sources.editions import OutputFolder
from tests.support.compare import collect_rows
from tests.support.tables import cube_row, write_file, write_tables


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in an isolated Spark session and returns stdout."""

    def build_isolated_session(master, settings):
        session = spark.newSession()
        for name, value in settings.items():
            session.conf.set(name, value)
        return session

    def run(*args) -> str:
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    monkeypatch.setattr(cli, "build_session", build_isolated_session)
    return run


def test_list_shows_every_job_and_stream_with_description(command):
    entries = [
        line.split(maxsplit=1)
        for line in command("list").splitlines()
        if line[0] == " "
    ]
    assert [name for name, _ in entries] == [*JOBS, *cli.STREAMS]


def test_every_job_and_stream_is_documented():
    page = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert re.findall(r"^\| `(\w+)`", page, re.MULTILINE) == [*JOBS, *cli.STREAMS]


def test_query_result_is_published_under_job_name(command, tmp_path):
    input_dir = write_tables(tmp_path, stock_cube=[cube_row("2024M05", 1)])
    output_dir = tmp_path / "out"
    command("run", "period_calendar", "--input", input_dir, "--output", output_dir)
    assert command("show", "--output", output_dir).startswith("period_calendar ")
    assert "2. kvt 2024" in command(
        "show", "--output", output_dir, "--table", "period_calendar"
    )
    command("export", "--output", output_dir, "--to", tmp_path / "text")
    (csv_path,) = (tmp_path / "text" / "period_calendar").glob("*.csv")
    assert csv_path.read_text().splitlines()[1].startswith("2024M05;1;2024-05-01;")


def test_exports_merged_cube_and_download_table_in_sorted_order(command, tmp_path):
    cube = [cube_row("2024M02", 5), cube_row("2024M01", 5)]
    outlets = [
        (1, "main", datetime(2024, month, 3), None, "001", 1, None, "2")
        for month in (1, 2)
    ]
    tables = {"cube_revisions": [cube_row("2024M02", 6)], "charger_outlets": outlets}
    input_dir = write_tables(tmp_path, stock_cube=cube, **tables)

    def export_and_read_column(job: str, table: str, column_index: int) -> list[str]:
        command("run", job, "--input", input_dir, "--output", tmp_path / job)
        command("export", table, "--output", tmp_path / job, "--to", tmp_path / "text")
        (csv_path,) = (tmp_path / "text" / table).glob("*.csv")
        return [
            line.split(";")[column_index]
            for line in csv_path.read_text().splitlines()[1:]
        ]

    assert export_and_read_column("cube_revision_merge", "stock_cube", 6) == ["5", "6"]
    assert export_and_read_column("charger_download_tables", "Figur 1", 0) == [
        "jan 2024",
        "feb 2024",
    ]


def test_report_refresh_logs_given_run_time(command, spark, tmp_path):
    outlets = [(1, "main", datetime(2024, 9, 3), None, "001", 7, None, "2")]
    input_dir = write_tables(tmp_path, charger_outlets=outlets)
    path_args = ["--input", input_dir, "--output", tmp_path / "out"]
    command("run", "report_refresh", *path_args, "--run-time", "2024-10-02 07:30")
    log_df = OutputFolder(spark, str(tmp_path / "out" / "run_log")).read("run_log")
    assert collect_rows(log_df) == [
        (7, "Ladestander", "2024M09", datetime(2024, 10, 2, 7, 30))
    ]


def test_watch_processes_backlog_in_multiple_micro_batches(command, spark, tmp_path):
    for month_code, count in (("2024M04", 100), ("2024M05", 142)):
        write_file(
            tmp_path / "drops" / f"{month_code}.parquet",
            "stock_cube",
            [cube_row(month_code, count)],
        )
    common_args = [
        "--output",
        tmp_path / "out",
        "--conf",
        "spark.sql.shuffle.partitions=2",
    ]
    command(
        "watch",
        "latest_stock",
        "--drops",
        tmp_path / "drops",
        "--batch-bytes",
        1,
        *common_args,
    )
    assert OutputFolder(spark, str(tmp_path / "out")).current().number == 1
    assert "|42 " in command("show", "--stream", "latest_stock", *common_args)


def test_registration_stream_requires_input_option_for_codebook(command, tmp_path):
    with pytest.raises(SystemExit, match="--input"):
        command(
            "watch",
            "registration_mix",
            "--drops",
            tmp_path,
            "--output",
            tmp_path / "out",
        )
