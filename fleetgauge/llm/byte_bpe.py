"""Byte-level BPE tokenization using a sentencepiece model built directly from a rank file."""

import re
from collections.abc import Mapping
from functools import cached_property
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from fleetgauge.llm.texts import sanitize_text
from fleetgauge.llm.vocabularies import read_ranks
from fleetgauge.llm.workers import with_batch_columns

# The pre-tokenization regex that the public byte-level rank files were built for.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16, the version tiktoken uses for splitting. The regex
# module may already recognize them, so they are masked during pre-tokenization. The first
# character class is only a prefilter for speed.
_AFTER_UNICODE_16 = re.compile(
    "[\u0558-\U0003fc3f](?<=["
    "\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd-\ua7f1"
    "\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010eee\U00011b0a"
    "\U00011db0-\U00011df1\U0001246f-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016ed3"
    "\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U000191d2"
    "\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001dfff"
    "\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U0003fc3f])"
)
_PRIVATE_USE = "\ue000"

# sentencepiece merges characters, so each byte outside visible ASCII is mapped to a Unicode letter.
_BYTE_TO_CHAR = [byte if 0x20 < byte < 0x7F else 0x100 + byte for byte in range(256)]
_CHAR_TO_BYTE = {char: byte for byte, char in enumerate(_BYTE_TO_CHAR)}
# sentencepiece requires an unknown piece. Mapped text has no spaces, so this one never matches.
_UNKNOWN_PIECE = "<no token>"

# Limits of each worker's pre-token cache: the number of entries added before it is reset, and the
# maximum length in bytes of a cached pre-token.
_REMEMBERED, _LONGEST_REMEMBERED = 600_000, 48


def _to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _to_bytes(piece: str) -> bytes:
    return piece.translate(_CHAR_TO_BYTE).encode("latin-1")


def serialize_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialize a sentencepiece BPE model with one piece per token, in order, scored by -rank."""
    model = ModelProto()
    for token, rank in ranks.items():
        model.pieces.add(piece=_to_piece(token), score=-rank)
    model.pieces.add(piece=_UNKNOWN_PIECE, type=ModelProto.SentencePiece.UNKNOWN)
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    trainer.model_type, trainer.vocab_size = TrainerSpec.BPE, len(model.pieces)
    trainer.unk_id, trainer.unk_piece = len(ranks), _UNKNOWN_PIECE
    trainer.bos_id = trainer.eos_id = trainer.pad_id = -1
    normalizer.name = "identity"
    normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = False
    return model.SerializeToString()


class ByteCodec:
    """Byte-level BPE encoder and decoder. A token's id is its rank."""

    def __init__(self, ranks: Mapping[bytes, int], split_pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = {token: rank for token, rank in ranks.items() if token}
        self.piece_ranks = list(self.ranks.values())
        self.model = serialize_model(self.ranks)
        self.pattern = regex.compile(split_pattern)
        self._known: dict[bytes, bytes] = {}

    def pre_tokens(self, text: str) -> list[str]:
        masked, n_masked = _AFTER_UNICODE_16.subn(_PRIVATE_USE, text)
        if n_masked or self.pattern.groups:
            return [
                text[slice(*match.span())] for match in self.pattern.finditer(masked)
            ]
        return self.pattern.findall(text, concurrent=False)

    def encode_batch(self, texts: pa.Array) -> list[pa.Array]:
        chunks = [
            pa.array(self.pre_tokens(text), pa.binary()) for text in texts.to_pylist()
        ]
        pre_tokens = (
            pa.chunked_array(chunks, pa.binary()).combine_chunks().dictionary_encode()
        )
        dict_ids = self._packed_ids(
            pre_tokens.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids_per_pre_token = pa.array(dict_ids, pa.binary()).take(pre_tokens.indices)
        ids_per_text = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, chunks)]), ids_per_pre_token
        )
        packed = pc.binary_join(ids_per_text, pa.scalar(b"")).to_pylist()
        offsets = np.cumsum([0, *map(len, packed)]) // 4
        ids = np.frombuffer(b"".join(packed), np.int32)
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)]

    def decode_batch(self, token_ids: pa.Array) -> list[pa.Array]:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        offsets = np.append(
            0, pc.list_value_length(token_ids).fill_null(0).to_numpy().cumsum()
        )
        token_lists = pa.ListArray.from_arrays(
            offsets, tokens, mask=token_ids.is_null()
        )
        return [pc.binary_join(token_lists, pa.scalar(b""))]

    def round_trip_batch(self, texts: pa.Array) -> list[pa.Array]:
        (token_ids,) = self.encode_batch(texts)
        return [token_ids, *self.decode_batch(token_ids)]

    def _packed_ids(self, pre_tokens: list[bytes]) -> list[bytes]:
        """Return each pre-token's ids as packed integers. In-vocabulary pre-tokens skip merging."""
        if not 0 < len(self._known) < len(self.ranks) + _REMEMBERED:
            self._known = {token: pack("i", rank) for token, rank in self.ranks.items()}
        packed = list(map(self._known.get, pre_tokens))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        encoded = self._processor.encode(
            [_to_piece(pre_tokens[i]) for i in cache_misses]
        )
        for i, piece_ids in zip(cache_misses, encoded, strict=True):
            packed[i] = pack(
                f"{len(piece_ids)}i", *map(self.piece_ranks.__getitem__, piece_ids)
            )
            if len(pre_tokens[i]) <= _LONGEST_REMEMBERED:
                self._known[pre_tokens[i]] = packed[i]
        return packed

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model, num_threads=1)

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id, decoded from the model's pieces; null for unused ids."""
        tokens = [None] * (max(self.piece_ranks) + 1)
        for piece_id, rank in enumerate(self.piece_ranks):
            tokens[rank] = _to_bytes(self._processor.id_to_piece(piece_id))
        return pa.array(tokens, pa.binary())


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    text_col: str = "text",
    split_pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column and, with ``round_trip``, a ``decoded`` column of their bytes.

    BPE merges run independently on each match of ``split_pattern``, lowest rank first and leftmost
    on ties. There are no special tokens and texts are never truncated. Null and empty texts have
    no ids. Duplicate rows are preserved and empty input gives empty output. Other columns pass
    through, including nulls, but existing columns with the output names are overwritten.
    """
    codec = ByteCodec(read_ranks(docs.sparkSession, ranks_path), split_pattern)
    text = sanitize_text(text_col)
    if round_trip:
        return with_batch_columns(
            docs, text, codec.round_trip_batch, "token_ids array<int>, decoded binary"
        )
    return with_batch_columns(docs, text, codec.encode_batch, "token_ids array<int>")


def decode_tokens(
    encoded: DataFrame, ranks_path: str, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column, which may be invalid UTF-8 if truncated.

    The result is null if the array is null or contains a null or out-of-vocabulary id, and empty
    if the array is empty. Duplicate rows are preserved and empty input gives empty output. Other
    columns pass through, but an existing ``decoded`` column is overwritten.
    """
    codec = ByteCodec(read_ranks(encoded.sparkSession, ranks_path))
    return with_batch_columns(
        encoded, F.col(ids_col), codec.decode_batch, "decoded binary"
    )
