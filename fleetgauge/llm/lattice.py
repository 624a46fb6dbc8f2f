"""Word likelihoods under a unigram subword language model (Kudo, 2018)."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from fleetgauge.llm.vocabularies import SPACE_MARKER

# Equal-length spans are batched through the forward algorithm, up to this many bytes per batch.
_BATCH_BYTES = 1 << 16
_DEAD, _ROOT = 0, 1


class PieceLattice:
    """A vocabulary of UTF-8 pieces, including all 256 bytes, with normalized probabilities."""

    def __init__(self, pieces: Sequence[bytes], weights: np.ndarray):
        self.pieces = pieces
        self.probabilities = weights / weights.sum()

    @classmethod
    def from_model(cls, model: ModelProto) -> "PieceLattice":
        """Build a lattice from a SentencePiece model's pieces and scores, lowercasing A-Z.

        Unigram scores are log probabilities. BPE scores only rank the pieces, so they are
        converted to weights using Zipf's law. Missing bytes get the minimum weight.
        """
        normal_pieces = [
            p for p in model.pieces if p.type == ModelProto.SentencePiece.NORMAL
        ]
        is_unigram = model.trainer_spec.model_type == TrainerSpec.UNIGRAM
        weights = Counter()
        for rank, piece in enumerate(
            sorted(normal_pieces, key=lambda p: -p.score), start=1
        ):
            piece_bytes = piece.piece.replace(SPACE_MARKER, " ").encode().lower()
            weights[piece_bytes] += math.exp(piece.score) if is_unigram else 1 / rank
        min_weight = min(weights.values(), default=1.0)
        for byte in range(256):
            weights.setdefault(bytes([byte]), min_weight)
        return cls(list(weights), np.array(list(weights.values())))

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return each word's natural log likelihood, marginalized over all segmentations."""
        result = np.zeros(len(words))
        for rows, edges in self._lattices(words):
            np.add.at(result, rows, self._forward(edges)[-1])
        return result

    def expected_counts(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by word counts."""
        trie, piece_nodes = self._trie
        node_counts = np.zeros(len(trie))
        for rows, edges in self._lattices(words):
            forward = self._forward(edges)
            depth = edges.shape[1]
            state_counts = np.zeros_like(forward)
            edge_counts = np.empty(edges.shape)
            state_counts[-1] = counts[rows]
            for pos in reversed(range(len(edges))):
                starts, end = slice(pos, pos + depth), pos + depth
                edge_probs = np.exp(
                    forward[starts] + self._log_weights[edges[pos]] - forward[end]
                )
                edge_counts[pos] = edge_probs * state_counts[end]
                state_counts[starts] += edge_counts[pos]
            node_counts += np.bincount(
                edges.ravel(), edge_counts.ravel(), len(node_counts)
            )
        return node_counts[piece_nodes]

    def _forward(self, edges: np.ndarray) -> np.ndarray:
        """Return each prefix's log probability. Leading rows pad for starts before the word."""
        length, depth, n_spans = edges.shape
        forward = np.full((length + depth, n_spans), -np.inf)
        forward[depth - 1] = 0
        for pos, incoming_edges in enumerate(edges):
            scores = forward[pos : pos + depth] + self._log_weights[incoming_edges]
            max_score = scores.max(axis=0)
            forward[pos + depth] = max_score + np.log(
                np.exp(scores - max_score).sum(axis=0)
            )
        return forward

    def _lattices(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(word row indices, edges)`` for each batch of equal-length word spans.

        A lattice factorizes between two bytes that are not adjacent in any piece. Splitting there
        preserves the likelihood and keeps the recursion short, even for scripts without spaces.
        """
        words = words.cast(pa.large_binary())
        _, offsets, data = words.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            words.offset : words.offset + len(words) + 1
        ]
        if not len(words) or bounds[0] == bounds[-1]:
            return
        data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        is_boundary = np.r_[True, ~self._joined[data[:-1], data[1:]], True]
        is_boundary[bounds] = True
        starts = np.flatnonzero(is_boundary)
        lengths = np.diff(starts)
        rows = np.searchsorted(bounds, starts, side="right") - 1
        for length in np.unique(lengths):
            span_ids = np.flatnonzero(lengths == length)
            batch_size = max(1, _BATCH_BYTES // length)
            for batch in np.split(
                span_ids, range(batch_size, len(span_ids), batch_size)
            ):
                yield rows[batch], self._edges(
                    data[starts[batch] + np.arange(length)[:, None]]
                )

    def _edges(self, span_bytes: np.ndarray) -> np.ndarray:
        """Return each substring's trie node, indexed by end position, descending length, span."""
        trie, _ = self._trie
        nodes = np.full(span_bytes.shape, _ROOT, trie.dtype)
        levels = []
        while (nodes := trie[nodes, span_bytes[len(levels) :]]).any():
            levels.append(nodes)
            nodes = nodes[:-1]
        edges = np.full(
            (len(span_bytes), len(levels), span_bytes.shape[1]), _DEAD, trie.dtype
        )
        for offset, level in enumerate(levels):
            edges[offset:, -1 - offset] = level
        return edges

    @cached_property
    def _trie(self) -> tuple[np.ndarray, np.ndarray]:
        """The transition table, indexed by node and byte, and the terminal node of each piece."""
        nodes = {b"": _ROOT}
        for piece in self.pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes) + 1)
        trie = np.full((len(nodes) + 1, 256), _DEAD, np.min_scalar_type(len(nodes)))
        for prefix, node in nodes.items():
            if prefix:
                trie[nodes[prefix[:-1]], prefix[-1]] = node
        return trie, np.array([nodes[piece] for piece in self.pieces])

    @cached_property
    def _joined(self) -> np.ndarray:
        """A boolean matrix of the byte pairs that occur consecutively in at least one piece."""
        is_adjacent = np.zeros((256, 256), bool)
        for pair in {pair for piece in self.pieces for pair in pairwise(piece)}:
            is_adjacent[pair] = True
        return is_adjacent

    @cached_property
    def _log_weights(self) -> np.ndarray:
        trie, piece_nodes = self._trie
        weights = np.full(len(trie), -np.inf)
        weights[piece_nodes] = np.log(self.probabilities)
        return weights
