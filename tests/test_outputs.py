"""Tests for output folders, keyed tables and the shared checkpoint directory."""

import time
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fleetgauge.parallel import run_concurrently
from fleetgauge.sources import folders
from fleetgauge.sources.divided import PartitionedTable
from fleetgauge.sources.editions import (
    NoPublishedEditionError,
    OutputFolder,
    ConcurrentPublishError,
)
from fleetgauge.sources.keyed import KeyedTable
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import make_df


@pytest.fixture
def output(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "my report"))


def make_key_value_df(spark, **values: int):
    return make_df(spark, "k string, v int", list(values.items()))


def test_new_folder_has_no_published_edition(output):
    assert not output.has_edition()
    with pytest.raises(NoPublishedEditionError):
        output.current()


def test_rerun_replaces_all_tables(spark, output):
    output.write_bundle(
        {"one": make_key_value_df(spark, a=1), "two": make_key_value_df(spark, b=2)}
    )
    output.write_bundle({"one": make_key_value_df(spark, c=3)})
    assert list(output.current().tables) == ["one"]
    assert collect_rows(output.read("one")) == [("c", 3)]


def test_failed_run_leaves_previous_edition_readable(spark, output):
    output.write_bundle({"one": make_key_value_df(spark, a=1)})
    failing_df = spark.range(1).select(F.raise_error("stopped").cast("int").alias("v"))
    with pytest.raises(Exception, match="stopped"):
        output.write_bundle({"one": make_key_value_df(spark, b=2), "two": failing_df})
    assert collect_rows(output.read("one")) == [("a", 1)]
    output.write_bundle({"one": make_key_value_df(spark, c=3)})
    assert collect_rows(output.read("one")) == [("c", 3)]


def test_partitioned_tables_preserve_types_and_column_order(spark, output):
    tables = {
        "codes": make_df(spark, "k string, v int", [("007", 1)]),
        "none": make_key_value_df(spark),
    }
    output.write_bundle(tables, partition_by={"codes": ["k"], "none": ["k"]})
    assert collect_rows(output.read("codes")) == [("007", 1)]
    assert output.read("none").dtypes == [("k", "string"), ("v", "int")]
    assert output.read("none").isEmpty()


@pytest.mark.parametrize("first", [0, 1], ids=["lower first", "higher first"])
def test_second_concurrent_publish_fails(spark, output, first):
    output.write_bundle({"t": make_key_value_df(spark, start=0)})
    drafts = []
    for run_id in range(2):
        drafts.append(output.begin())
        drafts[-1].write("t", make_key_value_df(spark, run=run_id))
    output.publish(drafts[first])
    with pytest.raises(ConcurrentPublishError):
        output.publish(drafts[1 - first])
    assert collect_rows(output.read("t")) == [("run", first)]
    assert output.publish(output.begin()).name == output.current().name


def test_publish_fails_on_conflict_between_check_and_manifest_write(
    output, monkeypatch
):
    slow_draft = output.draft(0, None)
    fast_draft = output.draft(1, None)
    original_seal = OutputFolder.seal

    def seal_with_conflict(folder, edition):
        if edition is slow_draft:
            output.publish(fast_draft)
        return original_seal(folder, edition)

    monkeypatch.setattr(OutputFolder, "seal", seal_with_conflict)
    with pytest.raises(ConcurrentPublishError):
        output.publish(slow_draft)
    assert output.current().name == fast_draft.name


def test_concurrent_runs_do_not_lose_published_updates(spark, output):
    def try_publish(run_id: int) -> int | None:
        edition = output.begin()
        previous_ids = edition.previous.notes["added"] if edition.previous else []
        edition.notes["added"] = [*previous_ids, run_id]
        time.sleep(run_id % 8 / 10)
        try:
            output.publish(edition)
        except ConcurrentPublishError:
            return None
        return run_id

    published_ids = run_concurrently(
        spark, [partial(try_publish, run_id) for run_id in range(24)]
    )
    assert try_publish(24) == 24
    assert set(published_ids) - {None} < set(output.current().notes["added"])


def test_replayed_batch_is_appended_once(spark, output):
    for batch_id in (0, 1, 1):
        edition = output.draft(batch_id, next(output.editions(before=batch_id), None))
        PartitionedTable("log").append(
            edition, make_key_value_df(spark, batch=batch_id)
        )
        output.seal(edition)
    assert_same_rows(output.read("log"), [("batch", 0), ("batch", 1)])


def test_append_rejects_changed_partition_columns(spark, output):
    with output.new_edition() as edition:
        PartitionedTable("t", "k").append(edition, make_key_value_df(spark, a=1))
    with pytest.raises(
        ValueError, match="other divisions"
    ), output.new_edition() as edition:
        PartitionedTable("t", "v").append(edition, make_key_value_df(spark, a=1))


def test_upsert_writes_only_changes_and_compaction_drops_superseded_rows(spark, output):
    table = KeyedTable("t", keys=["k"], max_parts=3)
    expected, stored_row_counts = {}, []
    for changes in ({"a": 1, "b": 1}, {"a": 2}, {"a": 3, "c": 3}, {"b": 4}, {"c": 5}):
        with output.new_edition() as edition:
            table.upsert(edition, make_key_value_df(spark, **changes))
        expected |= changes
        assert_same_rows(table.read(output.current()), expected.items())
        stored_row_counts.append(output.read("t").count())
    assert stored_row_counts == [2, 3, 5, 4, 5]
    *_, second_edition, _ = output.editions()
    assert_same_rows(table.read(second_edition), [("a", 2), ("b", 1)])


def test_unpublished_upsert_leaves_table_unchanged(spark, output):
    table = KeyedTable("t", keys=["k"])
    with output.new_edition() as edition:
        table.upsert(edition, make_key_value_df(spark, a=1))
    with pytest.raises(KeyboardInterrupt), output.new_edition() as edition:
        table.upsert(edition, make_key_value_df(spark, a=2))
        raise KeyboardInterrupt
    assert collect_rows(table.read(output.current())) == [("a", 1)]


def test_drop_materialized_only_drops_temporary_tables(spark, output):
    materialized_df = folders.materialize(make_key_value_df(spark, a=1), "released")
    folders.drop_materialized(materialized_df)
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("released-*"))
    with pytest.raises(KeyError):
        folders.drop_materialized(
            output.write_bundle({"t": make_key_value_df(spark, a=1)})["t"]
        )


def test_default_output_and_checkpoints_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Path(OutputFolder.for_job(spark, "job", None).path).parent == Path(
        checkpoint_dir
    )
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed_df = folders.checkpoint_to_shared_folder(spark.range(3))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
