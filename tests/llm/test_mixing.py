import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from fleetgauge.llm import mixing, queries
from fleetgauge.llm.mixing import SourceMix, sampling_hash
from fleetgauge.llm.texts import sanitize_text
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    count_rows,
    collect_sorted,
    split_words,
    without_broadcasts,
)
from tests.support.tables import make_df

pytestmark = pytest.mark.usefixtures("side_by_side")

SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes, weights, budget, max_epochs):
    targets, excess = dict.fromkeys(sizes, 0), Fraction(budget) * sum(sizes.values())
    while excess:
        under_cap = [
            s for s in sizes if weights.get(s) and targets[s] < max_epochs * sizes[s]
        ]
        shares = {
            s: targets[s] + excess * weights[s] / sum(map(weights.get, under_cap))
            for s in under_cap
        }
        targets |= {s: min(share, max_epochs * sizes[s]) for s, share in shares.items()}
        excess = sum(shares[s] - targets[s] for s in under_cap)
    return targets


def reference_mix(docs, weights, budget, max_epochs=2):
    """Select each source's documents in sampling-hash order to get closest to its target."""
    by_source = defaultdict(list)
    hashed_rows = docs.withColumn(
        "draw", sampling_hash(F.col("doc_id"), sanitize_text("text"), 0)
    ).collect()
    for row in sorted(hashed_rows, key=lambda row: row.draw):
        by_source[row.source].append((row.doc_id, len(split_words(row.text))))
    sizes = {
        source: sum(size for _, size in rows) for source, rows in by_source.items()
    }
    if not isinstance(weights, dict):
        weights = dict(
            zip(sorted(sizes, key=lambda s: (s is None, s or "")), cycle(weights))
        )
    expected = {}
    for source, target in reference_targets(sizes, weights, budget, max_epochs).items():
        remaining = int(target + Fraction(1, 2))
        sampled = Counter()
        for doc_id, size in by_source[source] * max_epochs:
            if 2 * remaining < size:
                break
            remaining, sampled[doc_id] = remaining - size, sampled[doc_id] + size
        for doc_id, size in by_source[source]:
            expected[doc_id] = (
                size,
                sizes[source],
                pytest.approx(float(target)),
                sampled[doc_id],
            )
    return expected


def corpus(spark):
    rng = random.Random(4)
    sources = ["hot"] * 12 + ["B", "a", "", "ｚ", "𝔘", None]
    rows = [(n, "w " * rng.randint(0, 40), rng.choice(sources)) for n in range(3000)]
    rows += [
        (-1 - n, text, "odd")
        for n, text in enumerate([*EDGE_CASE_TEXTS, "long " * 20_000])
    ]
    return make_df(
        spark, SCHEMA, [*rows, (None, "no id", "a"), (5000, None, "wordless")]
    )


def test_query_matches_reference_regardless_of_partitioning(spark, tmp_path):
    docs = corpus(spark)
    results = []
    for n_partitions in (1, 5):
        docs.repartition(n_partitions).write.parquet(
            f"{tmp_path}/{n_partitions}/documents.parquet"
        )
        results.append(
            count_rows(queries.source_mix(spark, f"{tmp_path}/{n_partitions}"))
        )
    assert results[0] == results[1]
    assert {row[0]: row[1:5] for row in results[0]} == reference_mix(
        docs, (5, 2, 1), 1.5
    )
    assert all(
        half <= full <= sampled <= 2 * size
        for _, size, *_, sampled, half, full in results[0]
    )


def test_nested_budgets_with_many_refinements_and_no_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 4)
    docs = corpus(spark)
    weights = {"hot": 6, "a": 3, None: 1, "absent": 9}
    budgets = (0.25, 1, 5)
    with without_broadcasts(spark):
        mix = SourceMix(docs, weights, budgets, max_epochs=3)
        ledger = mix.ledger().collect()
        mixed_rows = mix.documents().collect()
    for tier, budget in enumerate(budgets):
        actual = {
            r[0]: (*r[1:3], r.targets[tier], r.size * r.copies[tier]) for r in ledger
        }
        assert actual == reference_mix(docs, weights, budget, max_epochs=3)
        copies = [
            (row.doc_id, epoch) for row in ledger for epoch in range(row.copies[tier])
        ]
        assert Counter(
            (r.doc_id, r.epoch) for r in mixed_rows if r.tier <= tier
        ) == Counter(copies)


def test_weights_cycle_over_sources_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = make_df(session, SCHEMA, [(n, "w", f"{n:04}") for n in range(900)])
    ledger = SourceMix(docs, (5, 2, 1), [1], size=F.lit(8)).ledger()
    assert [row.targets[0] for row in collect_sorted(ledger)] == [15, 6, 3] * 300


def test_samples_duplicates_together_includes_ties_and_preserves_extra_columns(spark):
    docs = make_df(spark, SCHEMA, [(1, "a b", None)] * 2 + [(None, None, "wordless")])
    conflicting_cols = [
        "size",
        "draw",
        "id",
        "document",
        "copies",
        "odd.name",
        "epoch",
        "tier",
    ]
    mix = SourceMix(
        docs.withColumns(dict.fromkeys(conflicting_cols, F.lit("extra"))),
        [1],
        [0.25, 1.5],
    )
    assert count_rows(mix.documents()) == {
        (1, "a b", None, *["extra"] * 6, n, 1): 2 for n in (0, 1)
    }
    ledger = sorted(mix.ledger().collect(), key=str)
    assert ledger == [(1, 2, 4, [1, 6], [0, 2])] * 2 + [(None, 0, 0, [0, 0], [0, 0])]
    empty_mix = SourceMix(docs.limit(0), [1])
    assert empty_mix.ledger().dtypes == mix.ledger().dtypes
    assert empty_mix.ledger().collect() == empty_mix.documents().collect() == []


@pytest.mark.parametrize(
    ("weights", "budgets"), [([], [1]), ({"a": -1}, [1]), ([1], [2, 1])]
)
def test_rejects_invalid_weights_and_budgets(spark, weights, budgets):
    with pytest.raises(ValueError):
        SourceMix(make_df(spark, SCHEMA, []), weights, budgets)
