"""Check the physical plans of the corpus queries for scalability problems."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

import corpus_pipeline
from fleetgauge.llm import queries
from tests.llm.corpus import without_broadcasts
from tests.support.ahead import run_in_background

SINGLE_PASS_JOBS = [
    "token_counts",
    "document_licenses",
    "byte_bpe_round_trip",
    "document_secrets",
]
NATIVE_JOBS = ["benchmark_contamination", "personal_data", "source_mix"]
OTHER_JOBS = [
    "lattice_scores",
    "embedding_duplicates",
    "simhash_duplicates",
    "document_languages",
]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def corpus_plans(request, spark, small_dir, tokenizer_dir):
    """Capture the plans of each query's Parquet writes and result, with auto-broadcast disabled."""
    plans = defaultdict(str)
    write_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans[writer._df.sparkSession] += get_executed_plan(writer._df)
        write_parquet(writer, path)

    def collect_plans(name: str) -> str:
        session = spark.newSession()
        with without_broadcasts(session):
            return (
                get_executed_plan(getattr(queries, name)(session, small_dir))
                + plans[session]
            )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        with run_in_background(request, collect_plans) as futures:
            yield futures


@pytest.mark.parametrize("name", [*SINGLE_PASS_JOBS, *NATIVE_JOBS, *OTHER_JOBS])
def test_no_cross_joins_or_single_partition_shuffles(request, corpus_plans, name):
    plan = corpus_plans[request.node.nodeid].result()
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|BatchEvalPython|ExistingRDD", plan
    )
    assert bool(re.search("Arrow|Python|Pandas", plan)) == (name not in NATIVE_JOBS)
    assert ("Exchange" in plan) == (name not in SINGLE_PASS_JOBS)
    assert plan.count("ArrowEvalPython") <= 1
    # The only forced broadcast is the prefilter, which has a fixed size.
    assert all("slot" in join for join in re.findall("BroadcastHashJoin.*", plan))


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_evaluates_each_model_only_once(spark, small_dir, tokenizer_dir, name):
    docs = queries.read_input(spark, small_dir, "documents")
    plan = get_executed_plan(dict(corpus_pipeline.STAGES)[name](spark, docs, small_dir))
    assert plan.count("ArrowEvalPython") <= 1 and "SortMergeJoin" not in plan
