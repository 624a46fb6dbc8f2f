import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from fleetgauge.llm import queries
from fleetgauge.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_hamming_neighbours,
    find_simhash_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    count_rows,
    documents,
    collect_sorted,
    random_text,
    reference_connected_components,
    split_words,
    without_broadcasts,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def plain_fingerprint(text):
    words = split_words(text)
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words] * bool(
        words
    )
    hashes = [xxhash.xxh64(" ".join(s).encode(), seed=42).intdigest() for s in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_groups(fingerprints):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    return reference_connected_components(fingerprints, edges)


def test_fingerprint_matches_reference_for_edge_case_and_long_texts():
    for text in [
        *EDGE_CASE_TEXTS,
        "a tie of two",
        random_text(1, 70_000),
        "same " * 140_000,
    ]:
        assert fingerprint((text or "").encode(), 3) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize(("max_distance", "segments"), [(3, 2), (3, 4), (6, 3), (0, 2)])
def test_hamming_neighbours_match_brute_force_with_skewed_buckets(
    spark, max_distance, segments
):
    rng = random.Random(5)
    centres = [0, -1, *(rng.randrange(-(2**63), 2**63) for _ in range(2))]
    bit_masks = [1 << bit for bit in (0, 1, 15, 16, 20, 21, 30, 31, 32, 33, 42, 62)] + [
        -(2**63)
    ]
    fingerprints = {
        centre ^ sum(rng.sample(bit_masks, rng.randrange(6)))
        for centre in centres
        for _ in range(80)
    }
    fingerprints_df = spark.createDataFrame(
        [(node,) for node in fingerprints], "node long"
    )
    rows = find_hamming_neighbours(
        fingerprints_df, max_distance, segments, bucket_rows=4
    ).collect()
    assert {
        frozenset((node, neighbour))
        for node, neighbours in rows
        for neighbour in neighbours
    } == {
        frozenset(pair)
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    }


def test_groups_include_transitive_near_duplicates(spark):
    words = random_text(1, 600).split()
    texts = [*EDGE_CASE_TEXTS]
    for step in range(40):
        words[step * 15] = "edited"
        texts += [" ".join(words)] * (1 + step % 3)
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    groups = reference_groups(fingerprints)
    assert any(
        distance(fingerprints[doc_id], fingerprints[root_id]) > 3
        for doc_id, root_id in groups.items()
    )
    with without_broadcasts(spark):
        rows = find_simhash_groups(documents(spark, texts), bucket_rows=2).collect()
    assert {row.doc_id: row.component_id for row in rows} == groups


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    a, b, c, d = (random_text(seed, 50) for seed in range(4))
    rows = [(7, a, "x"), (3, a.upper().replace("É", "é"), "y"), (None, a, "z")]
    rows += [
        (1, b, "x"),
        (1, b, "x"),
        (1, b, None),
        (1, c, "x"),
        (None, d, "x"),
        (None, d, "x"),
    ]
    rows += [(9, None, "x"), (10, " ", "x")]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, key string")
    deduped_df = drop_near_duplicates(docs_df)
    assert count_rows(deduped_df.select("doc_id", F.lower("text"))) == dict.fromkeys(
        [(3, a), (1, b), (1, c), (None, d), (9, None)], 1
    )
    assert count_rows(deduped_df) == count_rows(
        drop_near_duplicates(spark.createDataFrame(rows[::-1], docs_df.schema))
    )


def test_query_matches_brute_force(spark, small_dir):
    docs = collect_sorted(queries.read_input(spark, small_dir, "documents"))
    fingerprints = {doc.doc_id: plain_fingerprint(doc.text) for doc in docs}
    groups = reference_groups(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert collect_sorted(queries.simhash_duplicates(spark, small_dir)) == expected


def test_probe_bucket_join_is_not_broadcast_despite_small_size_estimate(spark):
    fingerprints_df = spark.range(2_000).select(F.xxhash64("id").alias("node"))
    neighbours_df = find_hamming_neighbours(
        fingerprints_df.union(fingerprints_df.select(F.col("node").bitwiseXOR(1))), 3
    )
    pairs = {
        frozenset((node, neighbour))
        for node, neighbours in neighbours_df.collect()
        for neighbour in neighbours
    }
    assert len(pairs) == 2_000
    plan = neighbours_df._jdf.queryExecution().executedPlan().toString().splitlines()
    bucket_joins = [line for line in plan if "Join" in line and "part#" in line]
    assert bucket_joins and not [line for line in bucket_joins if "Broadcast" in line]
