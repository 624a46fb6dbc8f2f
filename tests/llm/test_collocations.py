import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetgauge.llm import collocations, phrase_counts, queries, sql
from fleetgauge.llm.collocations import BREAKS, mine_collocations
from fleetgauge.llm.phrase_counts import (
    SuffixPartitioner,
    count_phrases,
    plan_partitions,
)
from fleetgauge.llm.suffix_sort import END, find_frequent_prefixes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    lower_ascii,
    random_text,
    without_broadcasts,
)
from tests.support.compare import assert_matches_sql
from tests.support.tables import make_df

pytestmark = pytest.mark.usefixtures("side_by_side")


def reference_ngram_counts(rows, max_words):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                ends = range(start, min(start + max_words, len(words)) + 1)
                counts["und" if lang is None else lang].update(
                    tuple(words[start:end]) for end in ends
                )
    return counts


def reference_collocations(rows, min_count, max_words, top_n, absorbed_percent):
    for lang, freq in reference_ngram_counts(rows, max_words).items():
        frequent = {
            " ".join(ngram): ngram
            for ngram, count in freq.items()
            if len(ngram) > 1 and count >= min_count
        }
        scored = []
        for phrase, ngram in frequent.items():
            containing = (
                other
                for text, other in frequent.items()
                if other != ngram and f" {phrase} " in f" {text} "
            )
            if all(
                100 * freq[longer] < absorbed_percent * freq[ngram]
                for longer in containing
            ):
                splits, count, total = (
                    [
                        (k, freq[ngram[:k]], freq[ngram[k:]])
                        for k in range(1, len(ngram))
                    ],
                    freq[ngram],
                    freq[()],
                )
                score, k, *split_counts = min(
                    (1000 * count * total // (x * y), k, x, y) for k, x, y in splits
                )
                scored.append((phrase, count, *split_counts, total, score, k))
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        yield from (
            (lang, rank, *row) for rank, row in enumerate(scored[:top_n], start=1)
        )


suffix_lists = st.lists(
    st.tuples(st.lists(st.integers(0, 3), max_size=5), st.integers(1, 3)),
    min_size=1,
    max_size=40,
)


@settings(max_examples=200, deadline=None)
@given(
    partitions=st.lists(suffix_lists, min_size=1, max_size=3),
    min_count=st.integers(1, 6),
)
def test_frequent_prefix_counts_match_brute_force(partitions, min_count):
    words, partition_by_start, weights, expected = [], {}, [], Counter()
    for partition_id, suffixes in enumerate(partitions):
        for suffix, weight in suffixes:
            partition_by_start[len(words)] = partition_id
            words += [*suffix, END]
            weights.append(weight)
            expected.update(
                {(partition_id, *suffix[: n + 1]): weight for n in range(len(suffix))}
            )
    arrays = map(
        np.array, (words, list(partition_by_start), weights, list(map(len, partitions)))
    )
    actual = [
        ((partition_by_start[start], *words[start : start + length]), count)
        for step in find_frequent_prefixes(*arrays, min_count)
        for start, length, count in zip(*step, strict=True)
    ]
    assert sorted(actual) == sorted(
        item for item in expected.items() if item[1] >= min_count
    )


@pytest.mark.parametrize("rule", [(3, 5, 2000, 100), (2, 3, 25, 60)], ids=str)
def test_collocations_match_brute_force(spark, rule):
    rng = random.Random(5)
    parts = ["New York", "new\tyork city", "a", "a a", "b\x1c", ",\n", *"Ééｚ𝔘.\x0b"]
    rows = [(None, text) for text in EDGE_CASE_TEXTS] * 3 + [
        ("und", "two words"),
        ("", "a b a b a b"),
    ]
    rows += [(lang, " ".join(rng.choices(parts, k=30))) for lang in ["en", "d e"] * 45]
    with without_broadcasts(spark):
        actual = mine_collocations(
            make_df(spark, "lang string, text string", rows), *rule
        ).collect()
    assert sorted(map(tuple, actual)) == sorted(reference_collocations(rows, *rule))


def test_skewed_prefixes_are_balanced_across_partitions_and_counted_exactly(spark):
    rare_words = random_text(2, 120_000).split()
    lines = [
        f"of the {word} {other}."
        for word, other in zip(rare_words[::2], rare_words[1::2], strict=True)
    ]
    rows = [("en", " ".join(lines[n::50])) for n in range(50)] + [
        ("en", "so " * 100_000)
    ]
    texts = make_df(spark, "group string, text string", rows).repartition(4)
    partitioner = plan_partitions(texts, SuffixPartitioner(BREAKS, 5))
    blocks = texts.mapInArrow(partitioner.deal, phrase_counts._BLOCK_SCHEMA)
    suffix_count = F.sum(F.regexp_count("lines", F.lit("\n")))
    sizes = [n for _, n in blocks.groupBy("route").agg(suffix_count).collect()]
    assert len(sizes) == partitioner.routes > 50 and max(sizes) < 3 * sum(sizes) / len(
        sizes
    )
    expected = [
        ("en", " ".join(ngram), n)
        for ngram, n in reference_ngram_counts(rows, 5)["en"].items()
        if n >= 20
    ]
    assert sorted(map(tuple, count_phrases(texts, 20, 5, BREAKS).collect())) == sorted(
        expected
    )


def test_slicing_long_text_preserves_phrases_across_boundaries(spark):
    n_words = phrase_counts.SLICE_WORDS + 3
    text = " ".join(random.Random(6).choices("abc", k=n_words))
    texts = make_df(spark, "group string, text string", [("en", text)])
    expected = [
        ("en", " ".join(ngram), n)
        for ngram, n in reference_ngram_counts([("en", text)], 5)["en"].items()
    ]
    assert sorted(map(tuple, count_phrases(texts, 1, 5, BREAKS).collect())) == sorted(
        expected
    )
    blocks = texts.mapInArrow(
        SuffixPartitioner(BREAKS, 5).deal, phrase_counts._BLOCK_SCHEMA
    )
    words_per_slice = blocks.filter(
        F.col("lead") == phrase_counts._PARTIAL_COUNT_MARKER
    ).select("weight")
    assert words_per_slice.collect() == [(phrase_counts.SLICE_WORDS,), (3,)]


def test_scores_are_exact_when_products_exceed_64_bits(spark, monkeypatch):
    total = 9 * 10**15 + 1
    count = 10**12 + 7
    left = 3 * 10**12 + 1
    right = 10**12 + 9
    counts = [
        ("en", "", total),
        ("en", "a", left),
        ("en", "b", right),
        ("en", "a b", count),
    ]
    counts_df = make_df(spark, "group string, phrase string, count long", counts)
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts_df)
    (row,) = mine_collocations(make_df(spark, "lang string, text string", [])).collect()
    assert row.score == 1000 * count * total // (left * right)


def test_ignores_extra_columns_and_returns_no_rows_for_empty_input(spark):
    docs = make_df(
        spark,
        "lang string, text string",
        [(None, "A b. a B"), ("en", None), ("en", "")],
    )
    conflicting_columns = dict.fromkeys(
        ["group", "phrase", "count", "rank", "a", "odd.name"], F.lit("extra")
    )
    actual = mine_collocations(docs.withColumns(conflicting_columns), min_count=2)
    assert actual.collect() == [("und", 1, "a b", 2, 2, 2, 4, 2000, 1)]
    for empty_docs in (docs.limit(0), docs.filter("lang = 'en'")):
        empty_result = mine_collocations(empty_docs, min_count=1)
        assert empty_result.dtypes == actual.dtypes and empty_result.collect() == []


def test_query_matches_reference_sql(spark, medium_dir):
    actual = queries.phrase_collocations(spark, medium_dir)
    assert assert_matches_sql(actual, medium_dir, sql.PHRASE_COLLOCATIONS) > 0
