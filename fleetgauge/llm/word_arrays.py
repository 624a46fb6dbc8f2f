"""Dictionary-encode and decode batches of text without creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Words(NamedTuple):
    """Text ``t`` is encoded as ``numbers[offsets[t]:offsets[t + 1]]``, indexing ``vocabulary``."""

    vocabulary: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace (space, U+0009 to U+000D) and encode. Texts must be non-null."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        offsets = sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def spell(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Decode the word spans given by ``starts`` and ``lengths`` to space-separated strings."""
        offsets = sizes_to_offsets(lengths)
        positions = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
        return join_groups(self.vocabulary.take(self.numbers[positions]), offsets, " ")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def join_groups(strings: pa.Array, offsets: np.ndarray, separator: str) -> pa.Array:
    groups = pa.ListArray.from_arrays(offsets, strings)
    return pc.binary_join(groups, pa.scalar(separator, strings.type))
