"""Count phrases by multikey quicksort of suffix pointers (Bentley and Sedgewick, 1997)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

END = -1
_LESS, _EQUAL, _GREATER, _ABANDONED = range(4)


class Prefixes(NamedTuple):
    """Parallel arrays with each phrase's start offset (any occurrence), word length and count."""

    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


def find_frequent_prefixes(
    words: np.ndarray,
    pointers: np.ndarray,
    weights: np.ndarray,
    sizes: np.ndarray,
    min_count: int,
) -> Iterator[Prefixes]:
    """Yield the prefixes shared by suffixes whose ``weights`` sum to at least ``min_count``.

    A suffix runs from its pointer to the next ``END`` in ``words``, which bounds the sort depth.
    ``pointers`` holds consecutive partitions of the given ``sizes``, each counted independently.

    The suffixes in a partition share a prefix whose length is the partition's depth. Each
    partition is split three ways around a pivot chosen from the words that follow that prefix.
    The equal part holds all occurrences of one phrase and continues one word deeper. Parts whose
    total weight is below ``min_count`` are pruned. Each iteration splits all partitions at once.
    """
    depths = np.zeros(len(sizes), np.int64)
    rng = np.random.default_rng(0)
    while len(sizes):
        # Each pointer has already been advanced past its partition's common prefix.
        keys = words[pointers]
        pivots = np.cumsum(sizes) - 1 - rng.integers(sizes)
        sides = (np.sign(keys - np.repeat(keys[pivots], sizes)) + _EQUAL).astype(
            np.uint8
        )
        part_ids = sides.astype(np.intp) * len(sizes) + np.repeat(
            np.arange(len(sizes)), sizes
        )
        counts = np.bincount(part_ids, weights, 3 * len(sizes)).reshape(3, -1)

        is_active = counts >= min_count
        is_active[_EQUAL] &= keys[pivots] != END
        is_frequent = is_active[_EQUAL]
        starts = pointers[pivots[is_frequent]] - depths[is_frequent]
        yield Prefixes(
            starts,
            depths[is_frequent] + 1,
            counts[_EQUAL, is_frequent].astype(np.int64),
        )

        is_active = is_active.ravel()
        depths = np.concatenate([depths, depths + 1, depths])[is_active]
        sizes = np.bincount(part_ids, minlength=len(is_active))[is_active]
        order = np.where(is_active[part_ids], sides, _ABANDONED).argsort(kind="stable")[
            : sizes.sum()
        ]
        pointers = (pointers + (sides == _EQUAL))[order]
        weights = weights[order]
