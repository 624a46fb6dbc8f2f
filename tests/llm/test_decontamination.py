from contextlib import nullcontext

import duckdb
import pytest

from fleetgauge.llm import queries, sql
from fleetgauge.llm.decontamination import Decontaminator
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    count_rows,
    documents,
    collect_sorted,
    plain_words,
    random_text,
    make_documents_df,
    without_broadcasts,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def reference_overlap(text, items):
    words = plain_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, plain_words(item)) for item_id, item in items):
        width = min(13, len(item))
        ngrams = {
            tuple(item[start : start + width])
            for start in range(len(item) - width + 1)
            if width
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(str(n) for n in matched_ids if n is not None),
    )


@pytest.mark.parametrize(
    ("broadcasts", "shingle_words"), [(True, 3), (False, 3), (True, 1)]
)
def test_join_matches_sliding_window_reference(spark, broadcasts, shingle_words):
    item = random_text(1, 30).split()
    items = [
        (9, " ".join(item)),
        (10, " ".join(item[5:20])),
        (9, " ".join(item)),
        (3, "x"),
    ]
    items += [
        (2, "Two, WORDS"),
        (4, None),
        (5, "?!"),
        (None, "école"),
        (6, "again and " * 9),
    ]
    items += [(20 + seed, random_text(seed, 4 + seed, "a b")) for seed in range(12)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(item[start : start + n])
            for start, n in [(0, 12), (0, 13), (17, 13)]
        ),
    ]
    texts += ["-".join(item).upper(), "-".join(item), " ".join(reversed(item))]
    texts += [
        " ".join([*item[:14], "gap", *item[14:]]),
        f"{random_text(2, 20_000, 'a b')} {items[1][1]}",
    ]
    with nullcontext() if broadcasts else without_broadcasts(spark):
        decontaminator = Decontaminator(
            benchmark(spark, items), shingle_words=shingle_words
        )
        rows = collect_sorted(decontaminator.measure(documents(spark, texts)))
    actual = [(row.n_words, row.hit_words, row.item_ids) for row in rows]
    assert actual == [reference_overlap(text, items) for text in texts]


def test_five_percent_overlap_threshold_is_inclusive_and_applied_per_row(spark):
    passage = random_text(1, 13)
    at_threshold, below_threshold = (f"{passage} {'filler ' * n}" for n in (247, 248))
    rows = [
        (1, at_threshold),
        (1, at_threshold),
        (1, below_threshold),
        (None, passage),
        (None, "ok"),
        (2, None),
    ]
    decontaminator = Decontaminator(benchmark(spark, [(1, passage)]))
    clean_docs = decontaminator.clean(
        make_documents_df(spark, [*rows, (1, below_threshold)])
    )
    assert count_rows(clean_docs) == {
        (1, below_threshold): 2,
        (None, "ok"): 1,
        (2, None): 1,
    }


def test_shared_instruction_is_not_compared_once_per_item(spark):
    instruction = random_text(1, 20)
    n_items = 20_000
    repeats = 5_000
    items = benchmark(
        spark, [(n, f"{instruction} question{n}") for n in range(n_items)]
    )
    docs = documents(spark, [f"{instruction} " * repeats, "clean"])
    contaminated, clean = collect_sorted(Decontaminator(items).measure(docs))
    assert contaminated.hit_words == list(range(20 * repeats))
    assert (
        contaminated.item_ids == sorted(map(str, range(n_items)))
        and clean.item_ids == []
    )


def test_empty_benchmark_produces_no_matches(spark):
    overlap = Decontaminator(benchmark(spark, [])).measure(
        documents(spark, ["a b", None])
    )
    assert [row[2:] for row in collect_sorted(overlap)] == [
        (2, [], [], False),
        (0, [], [], False),
    ]


def test_query_matches_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
    expected = sorted(connection.sql(sql.BENCHMARK_CONTAMINATION).fetchall())
    rows = collect_sorted(queries.benchmark_contamination(spark, medium_dir))
    assert [tuple(row) for row in rows] == expected
    assert any(row.contaminated for row in rows)
