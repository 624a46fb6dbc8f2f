"""Count frequent phrases in a corpus by partitioning suffixes on their prefix and sorting them.

Every word starts a suffix, truncated to the maximum phrase length. Suffixes with the same first
word go to the same logical partition (a *route*), so sorting a route yields complete counts and
infrequent prefixes can be pruned early.

To handle skew, suffixes with a *hot prefix*, one too frequent for a single route, are partitioned
by one more word, repeatedly if the longer prefix is still hot. Only the hot prefix itself then
spans several routes, so each task pre-aggregates it before the shuffle, and the partial counts are
summed afterwards.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.suffix_sort import END, find_frequent_prefixes
from fleetgauge.llm.word_arrays import Words, join_groups
from fleetgauge.llm.workers import prepare_workers, share
from fleetgauge.sources.folders import drop_materialized, materialize

WORDS_PER_TASK = 2_000_000
# Expanded suffixes are several times the size of their text, so long input is processed in slices.
SLICE_WORDS = 1 << 19
# A worker holds only one route in memory at a time.
ROUTES_PER_TASK = 8
# Partition planning samples one in this many suffixes. The plan affects performance, never counts.
PLANNING_STRIDE = 1024
# Caps the broadcast plan at 8 MB. Hot prefixes beyond the cap each stay on a single route.
MAX_HOT_PREFIXES = 1 << 20

# A block holds a batch's distinct suffixes that share a prefix of ``lead`` words and each occur
# ``weight`` times. Its first line is the prefix, and each later line is the rest of one suffix.
_BLOCK_SCHEMA = "route long, group string, lead long, weight long, lines string"
_COUNT_SCHEMA = "group string, phrase string, count long"
_COUNT_COLUMNS = ["group", "phrase", "count"]
_PARTIAL_COUNT_MARKER = -1
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(strings)
    )


class _SuffixBatch:
    """The suffixes of a batch of ``group`` and ``text`` rows, indexed by starting word position."""

    def __init__(self, batch: pa.RecordBatch, break_pattern: str, max_words: int):
        segments = pc.split_pattern_regex(pc.ascii_lower(batch["text"]), break_pattern)
        self.words = Words.of(segments.flatten())
        groups = batch["group"].dictionary_encode()
        ends = self.words.offsets[1:]
        sizes = np.diff(self.words.offsets)
        self.starts = np.arange(len(self.words.numbers))
        self.lengths = np.minimum(np.repeat(ends, sizes) - self.starts, max_words)
        self.group_names = groups.dictionary
        segment_groups = groups.indices.take(pc.list_parent_indices(segments))
        self.groups = np.repeat(segment_groups.to_numpy(), sizes)
        self._word_hashes = _hash_strings(self.words.vocabulary)

    def group_hashes(self, starts: np.ndarray) -> np.ndarray:
        return _hash_strings(self.group_names)[self.groups[starts]]

    def extended(self, hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the phrase hashes after appending the words at ``positions``."""
        mixed = (
            hashes ^ self._word_hashes[self.words.numbers[positions]]
        ) * _ODD_MULTIPLIER
        return mixed ^ (mixed >> np.uint64(32))

    def blocks(
        self,
        starts: np.ndarray,
        lengths: np.ndarray,
        hashes: np.ndarray,
        prefix_len: int,
        num_routes: int,
    ) -> dict[str, np.ndarray | pa.Array]:
        """Build the block columns for the given suffixes, whose prefix hashes are ``hashes``."""
        keys = {"group": self.groups[starts]}
        for depth in range(lengths.max()):
            word_ids = self.words.numbers.take(starts + depth, mode="clip")
            keys[f"word_{depth}"] = np.where(depth < lengths, word_ids, END)
        grouped = pa.table(keys | {"at": np.arange(len(starts))}).group_by(
            [*keys], use_threads=False
        )
        distinct = grouped.aggregate([("at", "min"), ("at", "count")])
        indices, weights = (
            distinct["at_min"].to_numpy(),
            distinct["at_count"].to_numpy(),
        )
        order = np.argsort(hashes[indices] + weights.astype(np.uint64))
        indices, weights = indices[order], weights[order]

        block_keys = [
            weights,
            *(key[indices] for key in [*keys.values()][: prefix_len + 1]),
        ]
        block_starts = np.flatnonzero(np.diff(block_keys, prepend=0).any(axis=0))
        prefix_starts = starts[indices[block_starts]]
        offsets = np.append(block_starts, len(indices))
        line_starts = np.insert(
            starts[indices] + prefix_len, block_starts, prefix_starts
        )
        lines = self.words.spell(
            line_starts,
            np.insert(lengths[indices] - prefix_len, block_starts, prefix_len),
        )
        return {
            "route": ((hashes[indices[block_starts]] >> 32) * num_routes >> 32).astype(
                np.int64
            ),
            "group": self.group_names.take(self.groups[prefix_starts]),
            "lead": np.full(len(prefix_starts), prefix_len),
            "weight": weights[block_starts],
            "lines": join_groups(lines, offsets + np.arange(len(offsets)), "\n"),
        }


@dataclass(frozen=True)
class SuffixPartitioner:
    """Assigns suffixes to ``routes`` partitions; ``crowded`` holds the sorted hot prefix hashes."""

    breaks: str
    max_words: int
    routes: int = 1
    crowded: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))

    def probe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sample suffixes from each batch and yield all their prefix hashes, empty prefix included."""
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            suffixes = _SuffixBatch(batch, self.breaks, self.max_words)
            starts = rng.choice(
                suffixes.starts, -(-len(suffixes.starts) // PLANNING_STRIDE)
            )
            hashes = suffixes.group_hashes(starts)
            for prefix_len in range(self.max_words + 1):
                prefix_lens = np.full(len(starts), prefix_len)
                yield pa.record_batch(
                    {"hash": hashes.view(np.int64), "lead": prefix_lens}
                )
                can_extend = suffixes.lengths[starts] > prefix_len
                starts = starts[can_extend]
                hashes = suffixes.extended(hashes[can_extend], starts + prefix_len)

    def _is_crowded(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.crowded):
            return np.zeros(len(hashes), bool)
        return (
            self.crowded.take(np.searchsorted(self.crowded, hashes), mode="clip")
            == hashes
        )

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the suffix blocks of all texts. A suffix may extend past the end of its slice."""
        for batch in batches:
            suffixes = _SuffixBatch(batch, self.breaks, self.max_words)
            for offset in range(0, len(suffixes.starts), SLICE_WORDS):
                yield from self._deal_slice(
                    suffixes, suffixes.starts[offset : offset + SLICE_WORDS]
                )

    def _deal_slice(
        self, suffixes: _SuffixBatch, starts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        # Route partial counts by task, so those of a hot phrase don't all land in one partition.
        partial_route = TaskContext.get().partitionId() % self.routes
        hashes = suffixes.group_hashes(starts)
        for prefix_len in range(self.max_words + 1):
            is_hot = (
                self._is_crowded(hashes) if prefix_len else np.ones(len(starts), bool)
            )
            for mask, is_partial in ((~is_hot, False), (is_hot, True)):
                if len(selected := starts[mask]):
                    lengths = (
                        np.full(len(selected), prefix_len)
                        if is_partial
                        else suffixes.lengths[selected]
                    )
                    blocks = suffixes.blocks(
                        selected, lengths, hashes[mask], prefix_len, self.routes
                    )
                    if is_partial:
                        blocks["route"][:], blocks["lead"][:] = (
                            partial_route,
                            _PARTIAL_COUNT_MARKER,
                        )
                    yield pa.record_batch(blocks)
            can_extend = is_hot & (suffixes.lengths[starts] > prefix_len)
            starts = starts[can_extend]
            hashes = suffixes.extended(hashes[can_extend], starts + prefix_len)


def plan_partitions(
    texts: DataFrame, partitioner: SuffixPartitioner
) -> SuffixPartitioner:
    """Sample the corpus to choose a route count and find prefixes that would fill half a route."""
    prepare_workers(texts.sparkSession)
    prefix_counts = (
        texts.mapInArrow(partitioner.probe, "hash long, lead long")
        .groupBy("hash", "lead")
        .count()
    )
    prefix_counts = materialize(prefix_counts, "phrase-probes")
    sample_size = prefix_counts.filter("lead = 0").agg(F.sum("count")).first()[0] or 0
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_tasks = max(
        shuffle_partitions, -(-sample_size * PLANNING_STRIDE // WORDS_PER_TASK)
    )
    num_routes = max(1, min(sample_size, num_tasks * ROUTES_PER_TASK))
    hot_prefixes = prefix_counts.filter(
        (F.col("lead") > 0) & (F.col("count") > max(4, sample_size / num_routes / 2))
    )
    hashes = (
        hot_prefixes.orderBy(F.desc("count"))
        .limit(MAX_HOT_PREFIXES)
        .toArrow()["hash"]
        .to_numpy()
    )
    drop_materialized(prefix_counts)
    return replace(
        partitioner, routes=num_routes, crowded=np.sort(hashes.view(np.uint64))
    )


def _count_by_suffix_sort(blocks: pa.Table, min_count: int) -> pa.Table:
    groups = blocks["group"].combine_chunks()
    prefix_lens = blocks["lead"].to_numpy()
    bucket_ids = (
        groups.dictionary_encode().indices.to_numpy() * (prefix_lens.max() + 1)
        + prefix_lens
    )
    lines = pc.split_pattern(blocks["lines"].combine_chunks(), "\n")
    tails = pc.list_slice(lines, 1)
    block_ids = pc.list_parent_indices(tails).to_numpy()
    prefixes = pc.list_element(lines, 0).take(block_ids)
    suffixes = pc.binary_join_element_wise(
        prefixes, tails.flatten(), pa.scalar(" ", prefixes.type)
    )

    words = Words.of(suffixes)
    suffix_starts = words.offsets[:-1] + np.arange(len(suffixes))
    words = words._replace(numbers=np.insert(words.numbers, words.offsets[1:], END))
    order = np.argsort(bucket_ids[block_ids], kind="stable")
    sizes = np.bincount(bucket_ids[block_ids])
    weights = blocks["weight"].to_numpy()[block_ids[order]].astype(float)
    results = find_frequent_prefixes(
        words.numbers, suffix_starts[order], weights, sizes[sizes > 0], min_count
    )
    starts, lengths, counts = map(np.concatenate, zip(*results, strict=True))
    source_blocks = block_ids[np.searchsorted(suffix_starts, starts)]
    # A phrase shorter than its partitioning prefix is hot and already covered by partial counts.
    is_complete = lengths >= prefix_lens[source_blocks]
    phrases = words.spell(starts[is_complete], lengths[is_complete])
    return pa.table(
        [groups.take(source_blocks[is_complete]), phrases, counts[is_complete]],
        _COUNT_COLUMNS,
    )


def _count_partition(blocks: pa.Table, min_count: int) -> pa.Table:
    """Return complete counts of a route's frequent phrases, plus any partial counts sent to it."""
    is_partial = pc.field("lead") == _PARTIAL_COUNT_MARKER
    partial_counts = blocks.filter(is_partial)
    suffix_blocks = blocks.filter(~is_partial)
    phrases = pc.ascii_rtrim(partial_counts["lines"], "\n")
    counts = pa.table(
        [partial_counts["group"], phrases, partial_counts["weight"]], _COUNT_COLUMNS
    )
    return (
        pa.concat_tables([counts, _count_by_suffix_sort(suffix_blocks, min_count)])
        if len(suffix_blocks)
        else counts
    )


def count_phrases(
    texts: DataFrame, min_count: int, max_words: int, break_pattern: str
) -> DataFrame:
    """Return ``group``, ``phrase`` and ``count`` for phrases seen ``min_count`` or more times per group.

    ``texts`` must have non-null string columns ``group`` and ``text``. A phrase has up to
    ``max_words`` words, with A-Z lower-cased, and never spans a match of the regular expression
    ``break_pattern``. The count of the empty phrase is the group's total word count.
    """
    partitioner = plan_partitions(texts, SuffixPartitioner(break_pattern, max_words))
    broadcast_partitioner = share(texts.sparkSession, partitioner)
    return (
        texts.mapInArrow(
            lambda batches: broadcast_partitioner.value.deal(batches), _BLOCK_SCHEMA
        )
        .repartition(-(-partitioner.routes // ROUTES_PER_TASK), "route")
        .groupBy("route")
        .applyInArrow(lambda blocks: _count_partition(blocks, min_count), _COUNT_SCHEMA)
        .groupBy("group", "phrase")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_count)
    )
