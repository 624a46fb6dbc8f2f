"""Tests for the additional tables that jobs persist and for job behaviour on reruns."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetgauge.jobs import JOBS
from fleetgauge.plans.cubes.sql import CUBE_REVISION_MERGE
from fleetgauge.plans.rail.sql import RAIL_RELIABILITY_RECENT, RAIL_TARGET_BREACHES
from fleetgauge.plans.sql import is_valid_month_code
from fleetgauge.sources.editions import OutputFolder
from fleetgauge.sources.tables import (
    SchemaMismatchError,
    UnmergedInputError,
    read_table,
)
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)
from tests.support.tables import CARS, cube_row, make_df, write_file, write_tables
from tests.support.workbooks import workbook

pytestmark = pytest.mark.usefixtures("side_by_side")

MERGE_REJECTS_SQL = f"(FROM stock_cube UNION ALL FROM cube_revisions) WHERE NOT {is_valid_month_code('tid')}"


@pytest.fixture
def output(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "out"))


@pytest.mark.parametrize(
    ("job", "table", "rejected"),
    [
        (
            "stock_cube_load",
            "quarantine",
            f"stock_cube WHERE NOT {is_valid_month_code('tid')}",
        ),
        ("cube_revision_merge", "quarantine", MERGE_REJECTS_SQL),
        (
            "van_report",
            "quarantined_stock",
            f"stock_cube WHERE NOT {is_valid_month_code('tid')}",
        ),
        (
            "charger_splice",
            "quarantine",
            "charger_outlets WHERE yearmonthshort IS NULL",
        ),
        (
            "charger_report",
            "quarantine",
            "charger_outlets WHERE yearmonthshort IS NULL",
        ),
        (
            "projection_report",
            "quarantine",
            "projections WHERE ends_with(file_name, '_kf25.csv') "
            "AND (aar IS NULL OR isfinite(vaerdi) IS NOT TRUE)",
        ),
    ],
    ids=lambda value: value.split()[0],
)
def test_rejected_rows_are_quarantined_unmodified(
    spark, output, awkward_dir, job, table, rejected
):
    JOBS[job](spark, awkward_dir, output.path)
    quarantine_df = output.read(table).drop("reason")
    assert assert_matches_sql(quarantine_df, awkward_dir, f"FROM {rejected}") > 0


def test_report_writes_one_table_per_figure_and_is_idempotent(spark, output, small_dir):
    first_run_rows = collect_rows(JOBS["bus_report"](spark, small_dir, output.path))
    assert_same_rows(JOBS["bus_report"](spark, small_dir, output.path), first_run_rows)
    assert output.current().number == 1
    for figure in ("bus_registration_mix", "bus_year_end_stock"):
        assert (
            output.read(figure).count()
            == sum(row[0] == figure for row in first_run_rows)
            > 0
        )


def test_rail_report_includes_breaches_and_reliability(spark, output, small_dir):
    JOBS["rail_report"](spark, small_dir, output.path)
    assert_matches_sql(
        output.read("rail_target_breaches"), small_dir, RAIL_TARGET_BREACHES
    )
    assert_matches_sql(
        output.read("rail_reliability_recent"), small_dir, RAIL_RELIABILITY_RECENT
    )


def test_projection_series_include_legend_position(spark, tmp_path, output):
    stock = [
        ("bestand_kf25.csv", None, "Busser", None, fuel)
        for fuel in ("El", "Øvrige", "Ny")
    ]
    emissions = [
        ("udledninger_kf25.csv", "Søfart", t, None, None) for t in ("Total", "Busser")
    ]
    rows = [(1, *series, 2030, 1.0) for series in stock + emissions]
    JOBS["projection_report"](
        spark, write_tables(tmp_path / "in", projections=rows), output.path
    )

    def get_legend_positions(figure: str) -> dict:
        return dict(collect_rows(output.read(figure).select("series", "place")))

    assert get_legend_positions("bestand") == {"Oevrige": 1, "El": 7, "Ny": None}
    assert (
        get_legend_positions("sektor_total"),
        get_legend_positions("sektor_type"),
    ) == ({"Total": 4}, {"Busser": 5})


def test_loaded_stock_is_partitioned_by_vehicle_type_and_year(spark, tmp_path, output):
    rows = [
        cube_row("2024M12", 1),
        cube_row("2025M01", None, "99999"),
        cube_row("?", 1, "99999"),
    ]
    input_dir = write_tables(tmp_path / "in", stock_cube=rows)
    for _ in range(2):
        assert JOBS["stock_cube_load"](spark, input_dir, output.path).count() == 2
    stock_path = Path(output.current().table_path("stock"))
    assert {path.name for path in stock_path.glob(f"biltype={CARS}/*")} == {
        "aar=2024",
        "aar=2025",
    }
    assert collect_rows(output.read("unlabelled_codes")) == [("driv", "99999", 2)]


def test_cube_schema_mismatch_fails_before_writing_output(spark, tmp_path, output):
    cube_df = make_df(spark, "stock_cube", [cube_row("2024M12", 1)])
    mismatched_df = cube_df.withColumn("indhold", F.lit("1")).withColumnRenamed(
        "driv", "fuel"
    )
    mismatched_df.write.parquet(str(tmp_path / "stock_cube.parquet"))
    with pytest.raises(
        SchemaMismatchError, match="driv .* missing; indhold .* bigint but is string"
    ):
        JOBS["stock_cube_load"](spark, str(tmp_path), output.path)
    assert not Path(output.path).exists()


def test_merge_keeps_latest_fetched_version_of_each_cell(spark, tmp_path):
    earlier_ts, base_ts, later_ts = (datetime(2025, 1, day) for day in (1, 2, 3))
    cube_rows = [
        cube_row(f"2024M0{month}", 5, fetched=base_ts) for month in range(1, 6)
    ]
    versions = [
        (1, 9, earlier_ts),
        (2, None, later_ts),
        (3, 6, base_ts),
        (4, None, base_ts),
        (6, 1, earlier_ts),
    ]
    revisions = [cube_row(f"2024M0{month}", n, fetched=ts) for month, n, ts in versions]
    input_dir = write_tables(tmp_path, stock_cube=cube_rows, cube_revisions=revisions)
    merged_df = JOBS["cube_revision_merge"](spark, input_dir).orderBy("tid")
    assert collect_rows(merged_df.select("indhold", "action")) == [
        (5, "kept"),
        (None, "updated"),
        (6, "updated"),
        (5, "kept"),
        (5, "kept"),
        (1, "inserted"),
    ]


def test_revision_merge_is_idempotent_and_independent_of_batching(
    spark, tmp_path, output, awkward_dir
):
    cube_rows, revisions = (
        fetch_sql_rows(awkward_dir, f"FROM {t}")
        for t in ("stock_cube", "cube_revisions")
    )
    for batch_id, batch in enumerate([revisions[1::2], revisions[::2], revisions]):
        input_dir = write_tables(
            tmp_path / str(batch_id), stock_cube=cube_rows, cube_revisions=batch
        )
        merged_df = JOBS["cube_revision_merge"](spark, input_dir, output.path)
    assert_matches_sql(merged_df, awkward_dir, CUBE_REVISION_MERGE)
    assert output.read("changes").isEmpty()
    quarantine_df = output.read("quarantine").drop("reason")
    assert (
        assert_matches_sql(quarantine_df, awkward_dir, f"FROM {MERGE_REJECTS_SQL}") > 0
    )


def test_merge_rewrites_only_changed_month_partitions(spark, tmp_path, output):
    cube_rows = [
        cube_row(f"2024M0{month}", 5, distrikt=d) for month in (1, 2, 3) for d in (1, 2)
    ]
    revisions = [cube_row("2024M02", 6), cube_row("2024M03", 5)]
    input_dir = write_tables(tmp_path / "in", stock_cube=cube_rows)
    JOBS["cube_revision_merge"](spark, input_dir, output.path)
    write_file(tmp_path / "in" / "cube_revisions.parquet", "cube_revisions", revisions)
    JOBS["cube_revision_merge"](spark, input_dir, output.path)
    written_partitions = Path(output.current().table_path("stock_cube")).glob("tid=*")
    assert [path.name for path in written_partitions] == ["tid=2024M02"]
    assert sorted(
        n for (n,) in collect_rows(output.read("stock_cube")[["indhold"]])
    ) == [5] * 5 + [6]


def test_new_raw_month_fails_jobs_until_merged(spark, tmp_path):
    input_dir = str(tmp_path)
    cube_path = tmp_path / "stock_cube.parquet"
    write_file(cube_path / "1.parquet", "stock_cube", [cube_row("2024M12", 5)])
    write_file(
        tmp_path / "cube_revisions.parquet", "cube_revisions", [cube_row("2024M12", 7)]
    )
    JOBS["cube_revision_merge"](spark, input_dir, f"{input_dir}/stock_cube")
    write_file(cube_path / "2.parquet", "stock_cube", [cube_row("2025M01", 9)])
    write_file(tmp_path / "cube_revisions.parquet", "cube_revisions", [])
    with pytest.raises(UnmergedInputError, match="rerun"):
        JOBS["series_coverage"](spark, input_dir)
    merged_df = JOBS["cube_revision_merge"](spark, input_dir, f"{input_dir}/stock_cube")
    assert_same_rows(
        merged_df.select("indhold", "action"), [(7, "updated"), (9, "kept")]
    )
    assert read_table(spark, input_dir, "stock_cube").count() == 2


def test_report_allows_extra_column_but_rejects_renamed_column_in_one_file(
    spark, tmp_path, output
):
    for table_name in ("charger_outlets", "stock_cube"):
        write_file(
            tmp_path / f"{table_name}.parquet" / "first file.parquet", table_name, []
        )
    cube_df = make_df(spark, "stock_cube", [cube_row("2024M12", 1)])
    cube_path = f"{tmp_path}/stock_cube.parquet"
    cube_df.withColumn("note", F.lit("extra")).write.parquet(cube_path, mode="append")
    JOBS["charger_report"](spark, str(tmp_path), output.path)
    cube_df.withColumnRenamed("indhold", "antal").write.parquet(
        cube_path, mode="append"
    )
    with pytest.raises(SchemaMismatchError, match="indhold .* missing"):
        JOBS["charger_report"](spark, str(tmp_path), output.path)
    assert output.current().number == 0


def test_downstream_jobs_read_revisions_merged_into_input_dir(spark, tmp_path):
    revisions = [
        cube_row("2024M12", 7, fetched=datetime(2025, 2, 1)),
        cube_row("2025M01", 9),
    ]
    cube_rows = [cube_row("2024M12", 5)]
    input_dir = write_tables(tmp_path, stock_cube=cube_rows, cube_revisions=revisions)
    JOBS["cube_revision_merge"](spark, input_dir, f"{input_dir}/stock_cube")
    stock_df = JOBS["year_end_stock"](spark, input_dir).select(
        "omraade", "label", "vehicles"
    )
    assert_same_rows(stock_df, [("001", "2024", 7), ("001", "januar 2025", 9)])
    assert JOBS["revision_impact"](spark, input_dir).isEmpty()


def test_workbooks_merged_into_input_dir_accumulate(spark, tmp_path):
    for file_name in ("first.xlsx", "second.xlsx"):
        delivery = (1, "Bus", file_name, datetime(2025, 1, 1), workbook(Ark=["a"]))
        input_dir = write_tables(tmp_path, workbook_files=[delivery])
        JOBS["workbook_inbox_merge"](spark, input_dir, f"{input_dir}/sheet_cells")
    files_df = JOBS["file_catalog"](spark, input_dir).select("file_name")
    assert_same_rows(files_df, [("first.xlsx",), ("second.xlsx",)])
