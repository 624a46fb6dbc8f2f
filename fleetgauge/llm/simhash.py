"""Near-duplicate detection with SimHash and multi-index hashing (Norouzi et al., 2012)."""

from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetgauge.llm.components import label_components, reduce_to_spanning_edges
from fleetgauge.llm.tables import (
    is_broadcastable,
    join_on_key,
    lookup,
    materialize_with_row_ids,
    anti_join_on_key,
)
from fleetgauge.llm.texts import document_key, sanitize_text
from fleetgauge.llm.workers import with_batch_columns
from fleetgauge.sources.folders import materialize

FINGERPRINT_BITS = 64
SEED = 42
PROBES_PER_TASK = 8_000_000
_SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash (bitwise majority of the shingle hashes) as a signed 64-bit integer."""
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def _fingerprint_batch(shingle_words: int, texts: pa.Array) -> list[list[int]]:
    return [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]


def _build_segment_index(fingerprints: DataFrame, segments: int) -> DataFrame:
    """Build the index entries: one row per fingerprint and segment, with that segment's value."""
    bounds = pairwise(FINGERPRINT_BITS * i // segments for i in range(segments + 1))
    values = [
        F.shiftrightunsigned("node", lo).bitwiseAND((1 << (hi - lo)) - 1)
        for lo, hi in bounds
    ]
    return fingerprints.select(
        "node", F.posexplode(F.array(*values)).alias("segment", "value")
    )


def _generate_probes(fingerprints: DataFrame, segments: int, radius: int) -> DataFrame:
    """Enumerate the Hamming ball around each segment value.

    Probes above the original value are dropped, so each pair of values is probed in one direction.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for distance in range(radius + 1)
        for bits in combinations(range(-(-FINGERPRINT_BITS // segments)), distance)
    ]
    # Partition by probe count: a scan would size tasks by the much smaller fingerprint input.
    min_partitions = (
        fingerprints.count() * segments * len(flip_masks) // PROBES_PER_TASK
    )
    num_partitions = max(
        min_partitions, fingerprints.sparkSession.sparkContext.defaultParallelism
    )
    entries = _build_segment_index(
        fingerprints.repartition(num_partitions, "node"), segments
    )
    flipped = F.col("value").bitwiseXOR(F.col("flip"))
    exploded = entries.withColumn(
        "flip", F.explode(F.lit(flip_masks).cast("array<long>"))
    )
    return exploded.filter(flipped <= F.col("value")).select(
        "node", "segment", flipped.alias("value")
    )


def find_hamming_neighbours(
    fingerprints: DataFrame,
    max_distance: int,
    segments: int = 2,
    bucket_rows: int = 1024,
) -> DataFrame:
    """Find neighbours (``others``) within ``max_distance`` bits of distinct ``node`` fingerprints.

    Two neighbours differ by at most ``max_distance // segments`` bits in at least one segment, so
    probing that Hamming radius finds every pair. To limit skew, a bucket with more than
    ``bucket_rows`` entries is split into sub-buckets that are all probed, each in its own task.
    """
    if max_distance < 0 or not 2 <= segments <= FINGERPRINT_BITS:
        raise ValueError(
            "max_distance must not be negative, and segments must be from 2 to 64"
        )
    bucket_keys = ["segment", "value"]
    entries = _build_segment_index(fingerprints, segments)
    part_counts = entries.groupBy(*bucket_keys).agg(
        F.ceil(F.count("*") / bucket_rows).alias("parts")
    )
    skewed_buckets = materialize(part_counts.filter("parts > 1"), "crowded-buckets")
    num_parts = F.coalesce("parts", F.lit(1))

    buckets = (
        lookup(entries, skewed_buckets, bucket_keys, "node")
        .groupBy(*bucket_keys, F.pmod(F.xxhash64("node"), num_parts).alias("part"))
        .agg(F.collect_list("node").alias("members"))
    )
    base_probes = _generate_probes(fingerprints, segments, max_distance // segments)
    part_id = F.explode(F.sequence(F.lit(0), num_parts - 1)).alias("part")
    probes = lookup(base_probes, skewed_buckets, bucket_keys, "node").select(
        "node", *bucket_keys, part_id
    )

    def is_neighbour(other: Column) -> Column:
        return F.bit_count(other.bitwiseXOR(F.col("node"))).between(1, max_distance)

    neighbours = F.filter("members", is_neighbour)
    # Force a sort-merge join. Spark's size estimate ignores the rows added by explode, so it would
    # otherwise collect dozens of probes per fingerprint on the driver for a broadcast join.
    matches = probes.join(buckets.hint("merge"), [*bucket_keys, "part"])
    return matches.select("node", neighbours.alias("others")).filter(
        F.size("others") > 0
    )


def _assign_components(
    texts: DataFrame,
    shingle_words: int,
    max_distance: int,
    segments: int,
    bucket_rows: int,
) -> DataFrame:
    """Replace ``text`` with its fingerprint (``node``) and add each row's connected component."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    batch_fn = partial(_fingerprint_batch, shingle_words)
    fingerprinted = with_batch_columns(
        texts, F.col("text").cast("binary"), batch_fn, "node long"
    )
    rows = materialize_with_row_ids(fingerprinted.drop("text"), "fingerprints")
    fingerprints = materialize(rows.select("node").distinct(), "distinct-fingerprints")
    neighbours = find_hamming_neighbours(
        fingerprints, max_distance, segments, bucket_rows
    )
    return label_components(rows, reduce_to_spanning_edges(neighbours))


def find_simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    segments: int = 2,
    bucket_rows: int = 1024,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (long) and ``component_id`` (its group's minimum id).

    Text is split on ASCII whitespace, with A-Z lowercased. Every shingle contributes, regardless
    of text length, and a tied bit is set to 0. A text with fewer than ``shingle_words`` words
    forms a single shingle. Null, empty and blank texts have fingerprint 0 and are matched like any
    other text. Duplicate rows are preserved. Rows with a null id are grouped, but null is never
    the minimum id, so ``component_id`` is null only if every id in the group is null. Other
    columns are ignored, and empty input returns no rows.

    Fingerprints are deduplicated before the search. ``segments`` and ``bucket_rows`` affect
    performance only, not the result.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    labelled = _assign_components(
        texts, shingle_words, max_distance, segments, bucket_rows
    )
    return labelled.select("id", "node", "component_id").toDF(
        id_col, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    segments: int = 2,
    bucket_rows: int = 1024,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by :func:`find_simhash_groups`.

    The row with the smallest id is kept, nulls last. Ties between duplicate ids are broken by a
    content hash, so the result does not depend on row order.
    """
    key = document_key(id_col, text_col)
    texts = docs.select(F.col(id_col), sanitize_text(text_col), key).toDF(
        "id", "text", "key"
    )
    labelled = _assign_components(
        texts, shingle_words, max_distance, segments, bucket_rows
    )
    members = labelled.groupBy("component", "id", "key").agg(
        F.count("*").alias("repeats")
    )
    members = materialize(members, "group-members")
    first_key = F.min_by("key", F.struct(F.col("id").isNull(), "id", "key")).alias(
        "first"
    )
    groups = (
        members.groupBy("component")
        .agg(first_key, F.sum("repeats").alias("n"))
        .filter("n > 1")
    )
    group_members = lookup(
        members, materialize(groups, "groups"), ["component"], "key", "inner"
    )

    # Only the few retained keys that occur in multiple rows need window-based deduplication.
    duplicates = materialize(
        group_members.filter("key != first OR repeats > 1"), "duplicates"
    )
    tied_keys = duplicates.filter("key = first").select("key")
    tied_keys = F.broadcast(tied_keys) if is_broadcastable(tied_keys) else tied_keys
    dedup_window = Window.partitionBy(key).orderBy(
        F.xxhash64(F.struct("*").cast("string"))
    )
    deduplicated = (
        join_on_key(docs, key, tied_keys, "left_semi")
        .select(
            F.struct("*").alias("document"),
            F.row_number().over(dedup_window).alias("place"),
        )
        .filter("place = 1")
        .select("document.*")
    )
    return anti_join_on_key(docs, key, duplicates.select("key")).union(deduplicated)
