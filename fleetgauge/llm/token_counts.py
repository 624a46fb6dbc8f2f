"""Count byte-pair encoding (BPE) tokens without materializing the tokens themselves."""

import re
from functools import cached_property
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from fleetgauge.llm.texts import sanitize_text
from fleetgauge.llm.vocabularies import SPACE_MARKER, read_sentencepiece_model
from fleetgauge.llm.workers import WordCache, with_batch_columns

# A word and its leading spaces. No piece may span two segments, so each is merged independently.
_SEGMENT = re.compile(r" *[^ \n]+| +|\n")
_Piece = ModelProto.SentencePiece


class BpeTokenCounter:
    """Token counter for a SentencePiece BPE model with byte fallback."""

    def __init__(self, model: ModelProto):
        self.ranks = {
            piece.piece.replace(SPACE_MARKER, " "): -piece.score
            for piece in model.pieces
            if piece.type == _Piece.NORMAL
        }
        self.prefix = " " if model.normalizer_spec.add_dummy_prefix else ""
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        unsupported = {
            "is not a BPE model": trainer.model_type != TrainerSpec.BPE,
            "has no byte fallback": not trainer.byte_fallback,
            "rewrites text": normalizer.precompiled_charsmap
            or normalizer.remove_extra_whitespaces,
            "has pieces that span words": not all(map(_SEGMENT.fullmatch, self.ranks)),
            "has user-defined or unused pieces": any(
                piece.type in (_Piece.USER_DEFINED, _Piece.UNUSED)
                for piece in model.pieces
            ),
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(f"cannot count tokens: the model {' and '.join(reasons)}")

    def count_segment(self, segment: str) -> int:
        """Count the tokens in a segment as the number of initial symbols minus merges.

        An out-of-vocabulary character counts as one token per UTF-8 byte.

        Symbols are identified by start offset and form a doubly linked list through ``next_pos``
        and ``prev_pos``. The heap holds adjacent pairs as (rank, left, right, end), so the lowest
        rank pops first and ties go to the leftmost pair. Entries made stale by a merge are skipped.
        """
        get_rank, size = self.ranks.get, len(segment)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = [
            (rank, left, left + 1, left + 2)
            for left in range(size - 1)
            if (rank := get_rank(segment[left : left + 2])) is not None
        ]
        heapify(heap)
        merges = 0
        while heap:
            _, left, right, end = heappop(heap)
            if next_pos[left] != right or next_pos[right] != end:
                continue
            merges += 1
            next_pos[left], next_pos[right], prev_pos[end] = end, -1, left
            if left and (rank := get_rank(segment[prev_pos[left] : end])) is not None:
                heappush(heap, (rank, prev_pos[left], left, end))
            if (
                end < size
                and (rank := get_rank(segment[left : next_pos[end]])) is not None
            ):
                heappush(heap, (rank, left, end, next_pos[end]))
        if self._characters.issuperset(segment):
            return size - merges
        unmerged = (
            char for pos, char in enumerate(segment) if next_pos[pos] == pos + 1
        )
        return (
            size
            - merges
            + sum(len(c.encode()) - 1 for c in unmerged if c not in self.ranks)
        )

    def count(self, text: str) -> int:
        if not text:
            return 0
        segments = _SEGMENT.findall(self.prefix + text.replace(SPACE_MARKER, " "))
        return sum(map(self._counted.__getitem__, segments))

    def count_batch(self, texts: pa.Array) -> list[list[int]]:
        return [[self.count(text) for text in texts.to_pylist()]]

    @cached_property
    def _characters(self) -> frozenset[str]:
        return frozenset(piece for piece in self.ranks if len(piece) == 1)

    @cached_property
    def _counted(self) -> WordCache:
        return WordCache(self.count_segment)


def count_tokens(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns, using the SentencePiece model at ``model_path``.

    BOS and EOS tokens are not counted, strings such as ``<s>`` are treated as ordinary text, and
    texts are never truncated. Both counts are 0 for null or empty text. Rows are processed
    independently, so duplicates are preserved and empty input returns no rows. Other columns pass
    through unchanged, including nulls; existing ``n_bytes`` and ``n_tokens`` columns are replaced.
    """
    counter = BpeTokenCounter(read_sentencepiece_model(docs.sparkSession, model_path))
    text = sanitize_text(text_col)
    with_byte_counts = docs.withColumn("n_bytes", F.octet_length(text).cast("long"))
    return with_batch_columns(
        with_byte_counts, text, counter.count_batch, "n_tokens long"
    )
