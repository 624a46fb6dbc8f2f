"""Detect repetition loops in text, such as degenerate model output, using seed-and-extend.

A run with period q matches itself at a lag of q words. Even the shortest qualifying run overlaps
itself by some k words, so one of its k-grams recurs at lag q. That pair of occurrences is a seed,
and extending it along its diagonal while the words match recovers the run.

Comparing all pairs of occurrences would be quadratic on exactly the texts being detected. Within a
run, however, a k-gram with k >= q cannot recur at a lag below q, so comparing consecutive
occurrences is enough. Periods are therefore processed in bands, each using the longest k-grams
guaranteed to recur for that band.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetgauge.llm.texts import sanitize_text
from fleetgauge.llm.word_arrays import Words, join_groups, sizes_to_offsets
from fleetgauge.llm.workers import with_batch_columns

_RUN_FIELDS = ("start", "length", "period")
_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)


class NGramIndex:
    """Positions of the ``k``-grams that occur more than once, sorted by n-gram and then position.

    A longer n-gram's ID is derived from the IDs of the two shorter ones that cover it (prefix
    doubling), so there are no hash collisions.
    """

    def __init__(self, word_ids: np.ndarray):
        self.size, self.k = len(word_ids), 1
        self._index(np.arange(self.size), word_ids)

    def _index(self, positions: np.ndarray, ngram_keys: np.ndarray) -> None:
        order = np.argsort(ngram_keys, kind="stable")
        ngram_ids = np.cumsum(np.diff(ngram_keys[order], prepend=-1) != 0)
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        self.places, self.names = positions[order[is_repeated]], ngram_ids[is_repeated]

    def lengthen(self, k: int) -> None:
        while self.k < k:
            step = min(self.k, k - self.k)
            id_by_position = np.zeros(self.size + step, np.int64)
            id_by_position[self.places] = self.names
            suffix_ids = id_by_position[self.places + step]
            self._index(
                self.places[suffix_ids > 0],
                (self.names * (self.size + 1) + suffix_ids)[suffix_ids > 0],
            )
            self.k += step

    def seeds(self, min_lag: int) -> Iterator[tuple[int, int]]:
        """Return sorted ``(position, lag)`` pairs for n-grams next seen at lag ``min_lag..k``."""
        lags = np.diff(self.places)
        is_seed = (np.diff(self.names) == 0) & (lags >= min_lag) & (lags <= self.k)
        positions = self.places[:-1][is_seed]
        lags = lags[is_seed]
        order = np.argsort(positions)
        return zip(memoryview(positions[order]), memoryview(lags[order]), strict=True)


@dataclass(frozen=True)
class PeriodicRunFinder:
    """Finds periodic runs with at least ``min_length`` words and ``min_repeats`` repetitions."""

    min_length: int
    min_repeats: int

    def shortest_run(self, period: int) -> int:
        return max(self.min_length, self.min_repeats * period)

    def guaranteed_overlap(self, period: int) -> int:
        """Return the minimum self-overlap, in words, of any run with this period or longer."""
        return min(
            self.shortest_run(q) - q
            for q in range(period, period + self.min_length + 1)
        )

    def runs(self, word_ids: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield the start, length and minimal period of every run in an array of word IDs."""
        index = NGramIndex(word_ids)
        word_view = memoryview(word_ids)
        band_start = 1
        while len(index.places):
            index.lengthen(self.guaranteed_overlap(band_start))
            # The first seed on a diagonal marks the start of its match. Skip later seeds within
            # that match, since they would only produce duplicates.
            covered_end_by_lag: dict[int, int] = {}
            for start, lag in index.seeds(band_start):
                if start < covered_end_by_lag.get(lag, 0):
                    continue
                end = start + lag + index.k
                while end < index.size and word_view[end] == word_view[end - lag]:
                    end += 1
                covered_end_by_lag[lag] = end - lag
                if end - start >= self.shortest_run(lag):
                    yield start, end - start, lag
            band_start = index.k + 1

    def scan_batch(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's runs and the text with its repetitions removed."""
        vocabulary, word_ids, offsets = Words.of(texts)
        doc_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        # Give each text a disjoint word ID range so that seeds and matches cannot span texts.
        matches = sorted(
            self.runs(doc_indices * len(vocabulary) + word_ids),
            key=lambda run: run[::2],
        )
        start, length, period = np.array(matches, np.int64).reshape(-1, 3).T

        def count_by_position(positions: np.ndarray) -> np.ndarray:
            return np.bincount(positions, minlength=len(word_ids) + 1)[:-1]

        keep_mask = (
            np.cumsum(
                count_by_position(start + period) - count_by_position(start + length)
            )
            == 0
        )
        fields = [start - offsets[doc_indices[start]], length, period]
        runs = pa.StructArray.from_arrays(fields, _RUN_FIELDS)
        return [
            pa.ListArray.from_arrays(np.searchsorted(start, offsets), runs),
            join_groups(
                vocabulary.take(word_ids[keep_mask]),
                sizes_to_offsets(keep_mask)[offsets],
                " ",
            ),
        ]


def find_periodic_runs(
    docs: DataFrame, min_length: int = 6, min_repeats: int = 4, text_col: str = "text"
) -> DataFrame:
    """Add ``runs``, an array of (start, length, period) structs, and the ``collapsed`` text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal
    span in which words one period apart are equal, using the smallest such period. It is reported
    if it covers at least ``min_length`` words and ``min_repeats`` periods. Runs may overlap or
    nest, and are sorted by start, then by period. ``collapsed`` drops the words after each run's
    first period and joins the remaining words with single spaces.

    There is no limit on text or period length, and the search takes roughly O(n log n) time. Null
    or empty text has no runs and collapses to an empty string. Duplicate rows are preserved, and
    empty input returns an empty DataFrame. Other columns pass through unchanged, including nulls,
    but existing columns with the same names as the outputs are overwritten. No shuffle is needed.
    """
    if min_repeats < 2 or min_length < 0:
        raise ValueError(
            "a run shows its period at least twice, and has no negative length"
        )
    finder = PeriodicRunFinder(min_length, min_repeats)
    return with_batch_columns(docs, sanitize_text(text_col), finder.scan_batch, _SCHEMA)
