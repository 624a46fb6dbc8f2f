"""Tests for per-batch cost and compaction in tables and streams with long histories."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetgauge.sources.divided import PartitionedTable, hash_partition_expr
from fleetgauge.sources.editions import OutputFolder
from fleetgauge.streaming import cubes, inbox
from fleetgauge.streaming.drops import read_file_stream
from tests.support.compare import assert_same_rows
from tests.support.tables import cube_row, write_file
from tests.support.workbooks import workbook

pytestmark = pytest.mark.usefixtures("side_by_side")

NUM_BATCHES = PartitionedTable.max_parts + 2
DAYS = [datetime(2025, 1, 1) + timedelta(n) for n in range(NUM_BATCHES)]


def test_input_file_count_stays_bounded_over_fifty_equal_batches(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    table = PartitionedTable("log", hash_partition_expr(["id"], 2))
    file_counts, rewritten_batches = [], 0
    for batch in range(50):
        with output.new_edition() as edition:
            table.append(
                edition,
                spark.range(8, numPartitions=1).withColumn("batch", F.lit(batch)),
            )
        file_counts.append(len(table.read(edition, ["1"]).inputFiles()))
        compacted_dir = f"{edition.name}/log.compacted"
        rewritten_batches += sum(
            p["batches"] for p in table.parts(edition) if p["folder"] == compacted_dir
        )
    assert max(file_counts[:10]) == max(file_counts) == table.max_parts
    assert len(output.read("log").inputFiles()) == 2 * file_counts[-1]
    assert rewritten_batches < 2 * 50
    assert_same_rows(
        output.read("log"), [(n, batch) for n in range(8) for batch in range(50)]
    )


def run_stream(
    spark, tmp_path, table: str, start_query, batches: list[list[tuple]]
) -> str:
    """Ingest each list of rows as a micro-batch and assert that every table's history was compacted."""
    for batch_id, rows in enumerate(batches):
        write_file(path := tmp_path / "drops" / f"{batch_id}.parquet", table, rows)
        os.utime(path, (0, 1000 + batch_id))
    output = OutputFolder(spark, f"{tmp_path}/out")
    start_query(
        read_file_stream(spark, f"{tmp_path}/drops", table, 1), output.path
    ).awaitTermination()
    edition = output.current()
    parts_per_table = [
        entry["parts"] for entry in edition.tables.values() if entry.get("parts")
    ]
    assert edition.number == NUM_BATCHES - 1 and {
        len(parts) for parts in parts_per_table
    } == {3}
    return output.path


def test_revisions_are_deduplicated_after_compaction(spark, tmp_path):
    versions = [cube_row("2024M12", n, fetched=day) for n, day in enumerate(DAYS)]
    batches = [[version, versions[0]] for version in versions]
    output_dir = run_stream(
        spark, tmp_path, "cube_revisions", cubes.start_revision_upsert, batches
    )
    revised_df = cubes.read_revised_cells(spark, output_dir)
    assert_same_rows(
        revised_df["indhold", "versions"], [(NUM_BATCHES - 1, NUM_BATCHES)]
    )


def test_triggers_are_deduplicated_after_compaction(spark, tmp_path):
    monthly_rows = [
        cube_row(f"{2000 + n}M01", 1, fetched=day) for n, day in enumerate(DAYS)
    ]
    batches = [[row, monthly_rows[0]] for row in monthly_rows]
    output_dir = run_stream(
        spark, tmp_path, "stock_cube", cubes.start_refresh_triggers, batches
    )
    triggers_df = OutputFolder(spark, output_dir).read("triggers")
    assert_same_rows(triggers_df[["triggered_at"]], [(day,) for day in DAYS])


def test_deliveries_are_deduplicated_after_compaction(spark, tmp_path):
    versions = [(1, "Bus", "a.xlsx", day, workbook(Ark=["a"])) for day in DAYS]
    batches = [[version, versions[0]] for version in versions]
    output_dir = run_stream(
        spark, tmp_path, "workbook_files", inbox.start_workbook_inbox, batches
    )
    status_df = inbox.read_inbox_status(spark, output_dir)
    assert_same_rows(status_df, [(1, "Bus", "a.xlsx", NUM_BATCHES, 0, DAYS[-1], 1)])
    assert OutputFolder(spark, output_dir).read("cells").count() == NUM_BATCHES
