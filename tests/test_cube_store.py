"""Tests for incremental cube merges as raw files are added, rewritten and removed."""

from datetime import datetime
from random import Random

import pytest

from fleetgauge.plans.cubes.cells import read_stock
from fleetgauge.plans.cubes.revisions import cube_revision_merge
from fleetgauge.plans.cubes.sql import CUBE_REVISION_MERGE
from fleetgauge.plans.sql import is_valid_month_code
from fleetgauge.sources.editions import OutputFolder
from fleetgauge.sources.tables import (
    SchemaMismatchError,
    UnmergedInputError,
    read_table,
)
from tests.support.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.support.tables import cube_row, make_unreadable, write_file

pytestmark = pytest.mark.usefixtures("side_by_side")

LATER = datetime(2025, 2, 1)


class CubeHarness:
    """Test harness that writes multi-file cube and revision tables and merges them in place."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.output = OutputFolder(spark, f"{folder}/stock_cube")
        self.revise()

    def write(self, name: str, *rows):
        path = self.folder / "stock_cube.parquet" / f"{name}.parquet"
        write_file(path, "stock_cube", rows)
        return path

    def revise(self, *rows, name: str = "inbox") -> None:
        path = self.folder / "cube_revisions.parquet" / f"{name}.parquet"
        write_file(path, "cube_revisions", rows)

    def merge(self, output_dir: str | None = None):
        return cube_revision_merge(
            self.spark, str(self.folder), output_dir or self.output.path
        )


def test_detects_same_size_rewrite_without_reading_other_files(spark, tmp_path):
    cube = CubeHarness(spark, tmp_path / "my input")
    unchanged_file = cube.write("other [1], 50%", cube_row("2024M12", 1, distrikt=2))
    size = cube.write("rewritten", cube_row("2024M12", 5)).stat().st_size
    cube.merge()
    make_unreadable(unchanged_file)
    assert (
        cube.write("rewritten", cube_row("2024M12", 9, fetched=LATER)).stat().st_size
        == size
    )
    with pytest.raises(UnmergedInputError, match="rewritten.parquet has changed"):
        read_table(spark, str(cube.folder), "stock_cube")
    assert_same_rows(cube.merge()["indhold", "action"], [(1, "kept"), (9, "kept")])
    assert_same_rows(cube.output.read("changes")[["indhold"]], [(9,)])
    cube.merge()
    assert len(list((cube.folder / "stock_cube").iterdir())) == 2
    assert read_table(spark, str(cube.folder), "stock_cube").count() == 2


def test_merge_deletes_rows_removed_from_raw_files(spark, tmp_path):
    cube = CubeHarness(spark, tmp_path)
    duplicate_row = cube_row("2024M01", 1)
    latest_fetch_time = datetime(2025, 3, 1)
    superseding_row = cube_row("2024M04", 4, fetched=latest_fetch_time)
    undated_row = cube_row("?", 0)
    cube.write(
        "a",
        duplicate_row,
        cube_row("2024M02", 9),
        cube_row("2024M03", 3),
        superseding_row,
        undated_row,
    )
    cube.write("b", duplicate_row)
    removed_file = cube.write("c", cube_row("2024M05", 5))
    cube.revise(cube_row("2024M04", 40, fetched=LATER))
    assert {action for (action,) in cube.merge()[["action"]].collect()} == {"kept"}
    cube.write("a", cube_row("2024M02", 2))
    removed_file.unlink()
    cube.revise()
    expected = [
        ("2024M01", 1, "kept"),
        ("2024M02", 2, "kept"),
        ("2024M04", 40, "inserted"),
    ]
    assert_same_rows(cube.merge()["tid", "indhold", "action"], expected)
    assert cube.output.read("quarantine").isEmpty()


def test_incremental_merges_match_full_merge_of_final_state(
    spark, tmp_path, awkward_dir
):
    cube = CubeHarness(spark, tmp_path)
    rng = Random(1)
    cells = fetch_sql_rows(awkward_dir, "FROM stock_cube")
    revisions = fetch_sql_rows(awkward_dir, "FROM cube_revisions")
    for step, names in enumerate(["ab", "bc", "a"]):
        for name in names:
            cube.write(name, *rng.sample(cells, len(cells) // 2))
        cube.revise(*rng.sample(revisions, len(revisions) // 2), name=str(step))
        assert_matches_sql(cube.merge(), str(tmp_path), CUBE_REVISION_MERGE)
    rejected_df = (
        cube.output.read("quarantine")
        .filter("reason LIKE '%stock_cube'")
        .drop("reason")
    )
    invalid_month_sql = f"FROM stock_cube WHERE NOT {is_valid_month_code('tid')}"
    assert assert_matches_sql(rejected_df, str(tmp_path), invalid_month_sql) > 0


def test_merge_and_calendar_read_only_affected_month_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    cube = CubeHarness(session, tmp_path)
    cube.write(
        "a", cube_row("2024M01", 1), cube_row("2024M02", 2), cube_row("2024M03", None)
    )
    cube.merge()
    make_unreadable(*tmp_path.glob("stock_cube/**/tid=2024M0[13]/*.parquet"))
    cube.revise(cube_row("2024M02", None, fetched=LATER), cube_row("2024M04", 4))
    cube.merge()
    _, calendar = read_stock(session, str(tmp_path))
    assert calendar.months == ((2024, 1), (2024, 4))


def test_revisions_merged_by_another_job_propagate_to_separate_store(spark, tmp_path):
    cube = CubeHarness(spark, tmp_path / "in")
    other_output_dir = str(tmp_path / "out")
    cube.write("a", cube_row("2024M12", 5))
    cube.merge(other_output_dir)
    cube.revise(cube_row("2024M12", 7))
    cube.merge()
    cube.revise()
    cube.write("b", cube_row("2025M01", 9))
    assert_same_rows(
        cube.merge(other_output_dir)["indhold", "action"], [(7, "updated"), (9, "kept")]
    )


def test_falls_back_to_merged_cube_when_raw_table_is_missing(spark, tmp_path):
    source = CubeHarness(spark, tmp_path / "first")
    archived = CubeHarness(spark, tmp_path / "archived")
    source.write("a", cube_row("2024M12", 5))
    with pytest.raises(FileNotFoundError):
        archived.merge()
    source.merge(archived.output.path)
    archived.revise(cube_row("2025M01", 9))
    for output_dir in (str(tmp_path / "out"), None):
        assert_same_rows(archived.merge(output_dir)[["indhold"]], [(5,), (9,)])


def test_merge_rejects_new_file_with_mismatched_schema(spark, tmp_path):
    cube = CubeHarness(spark, tmp_path)
    valid_file = cube.write("a", cube_row("2024M12", 5))
    cube.merge()
    write_file(valid_file.with_name("b.parquet"), "codebook", [("driv", "1", "El")])
    with pytest.raises(SchemaMismatchError):
        cube.merge()
    assert cube.output.current().number == 0


def test_deduplicates_without_key_collisions_for_extreme_district_ids(spark, tmp_path):
    cube = CubeHarness(spark, tmp_path)
    districts = [1, 1 + 2**46, -1, 2**63 - 1, -(2**63)]
    cube.write(
        "a", *(cube_row("9999M12", 5, distrikt=district) for district in 3 * districts)
    )
    cube.revise(cube_row("9999M12", 7, fetched=LATER))
    expected = [
        (1, 7, "updated"),
        *((district, 5, "kept") for district in districts[1:]),
    ]
    assert_same_rows(cube.merge()["distrikt", "indhold", "action"], expected)
    assert_same_rows(cube.output.read("superseded")["distrikt", "indhold"], [(1, 5)])
