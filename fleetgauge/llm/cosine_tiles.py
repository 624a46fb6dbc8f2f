"""Cosine similarity search between two tiles of vectors, in PCA order with early pruning."""

from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np

# Rotation error in a cosine is far smaller than this. Pairs this near the threshold are recomputed.
TOLERANCE = 1e-9
_FIRST_STAGE_DIMENSIONS = 8
_PAIR_BATCH_SIZE = 1 << 20
# Below this fraction of remaining candidates, per-pair dot products beat a matrix product.
_SPARSE_THRESHOLD = 1 / 64


class Tile:
    """Vectors of equal dimension, along with their unit vectors rotated into the ``axes`` basis.

    The axes are orthonormal, so the rotation preserves cosines. Vectors with fewer dimensions than
    the basis are zero-padded, and any dimensions beyond the basis are left unrotated.
    """

    def __init__(self, vectors: np.ndarray, axes: np.ndarray):
        # Scaling by a power of two is exact, and keeps the squares of extreme values finite.
        self.vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.linalg.norm(self.vectors, axis=1)
        n_axes = len(axes)
        padding = [(0, 0), (0, max(0, n_axes - vectors.shape[1]))]
        unit_vectors = np.pad(self.vectors / self.norms[:, None], padding)
        self.rotated = np.hstack(
            [unit_vectors[:, :n_axes] @ axes, unit_vectors[:, n_axes:]]
        )

    def suffix_norms(self, start: int) -> np.ndarray:
        return np.linalg.norm(self.rotated[:, start:], axis=1)

    def abridged(self, stop: int) -> np.ndarray:
        """Return the leading coordinates and suffix norm, whose dot products bound the cosines."""
        return np.column_stack([self.rotated[:, :stop], self.suffix_norms(stop)])


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def _dimension_slices(n_dims: int) -> list[slice]:
    """Split the dimensions into consecutive slices whose end offsets double."""
    stops = [0]
    while stops[-1] < n_dims:
        stops.append(max(_FIRST_STAGE_DIMENSIONS, 2 * stops[-1]))
    return [slice(*bounds) for bounds in pairwise(stops)]


def find_similar_pairs(
    left: Tile, right: Tile, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the ``left`` and ``right`` row indices of pairs whose cosine is at least ``threshold``.

    After each slice of dimensions, the remaining ones can add at most the product of the two suffix
    norms to the partial dot product. A pair is pruned once this upper bound is below the threshold.
    """
    stages = [
        (dims, left.suffix_norms(dims.stop), right.suffix_norms(dims.stop))
        for dims in _dimension_slices(left.rotated.shape[1])
    ]
    left_truncated = cache(left.abridged)
    right_truncated = cache(right.abridged)
    batch_size = max(1, _PAIR_BATCH_SIZE // len(right.rotated))
    for start in range(0, len(left.rotated), batch_size):
        rows = slice(start, start + batch_size)
        remaining_stages = iter(stages)
        for dims, left_suffix, right_suffix in remaining_stages:
            upper_bounds = (
                left_truncated(dims.stop)[rows] @ right_truncated(dims.stop).T
            )
            is_candidate = upper_bounds >= threshold - TOLERANCE
            if np.count_nonzero(is_candidate) < _SPARSE_THRESHOLD * is_candidate.size:
                break
        flat_indices = np.flatnonzero(is_candidate)
        i, j = np.divmod(flat_indices + start * len(right_suffix), len(right_suffix))
        dots = upper_bounds.take(flat_indices) - left_suffix[i] * right_suffix[j]
        for dims, left_suffix, right_suffix in remaining_stages:
            dots += _rowwise_dot(left.rotated[i, dims], right.rotated[j, dims])
            is_candidate = (
                dots + left_suffix[i] * right_suffix[j] >= threshold - TOLERANCE
            )
            i = i[is_candidate]
            j = j[is_candidate]
            dots = dots[is_candidate]
        borderline = dots < threshold + TOLERANCE
        a, b = i[borderline], j[borderline]
        dots[borderline] = _rowwise_dot(left.vectors[a], right.vectors[b]) / (
            left.norms[a] * right.norms[b]
        )
        yield i[dots >= threshold], j[dots >= threshold]
