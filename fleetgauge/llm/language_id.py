"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split greedily into the longest phrases that occur in a language's sample. The closer the
text is to the language, the longer the phrases and the fewer of them it needs.
"""

import math
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.tables import lookup
from fleetgauge.llm.texts import (
    UNDETERMINED_LANGUAGE,
    build_translation_table,
    sanitize_text,
)
from fleetgauge.llm.workers import with_batch_columns
from fleetgauge.sources.folders import materialize

# Texts are parsed in blocks of this many bytes, vectorized across all blocks of a batch. Phrases
# can span block boundaries, so the size affects performance only, not the result.
BLOCK_BYTES = 512
# Every Nth sampled text is held out of the automaton to calibrate its language's bits per byte.
CALIBRATION_STRIDE = 5
# Longer texts produce large automata, so they are used only if there are too few shorter ones.
LONG_TEXT_BYTES = 16_384

_LETTER = r"\p{L}"
_LETTER_TRANSLATION_TABLE = build_translation_table(string.ascii_lowercase)
_WARMUP_BYTES = 96
# Phrase allowance for one rare word, so that it does not give a short text a low familiarity.
_SPARE_PHRASES = 3
# Fallback bits per byte of in-language text and of noise, for languages with too few texts.
_DEFAULT_CALIBRATION = 6.0, 10.0
_SCHEMA = "lang_pred string, score double, bits_per_byte double, familiarity double"


def normalize(text: str) -> bytes:
    """Return lowercased words without ASCII digits or punctuation, with a space on either side."""
    return b" ".join(
        [b"", *text.lower().encode().translate(_LETTER_TRANSLATION_TABLE).split(), b""]
    )


def build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Return each state's transitions. The paths from state 0 are the substrings of ``sample``."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for byte in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return transitions


class PhraseParser:
    """A suffix automaton that starts a new phrase whenever a byte has no transition.

    Transitions are stored sparsely. Each state has a bitmask of its outgoing symbols, packed into
    64-bit cells, and a symbol's rank among the set bits indexes its target state. This takes about
    30 bytes per byte of sample.
    """

    def __init__(self, sample: bytes):
        alphabet = bytes(sorted(set(sample)))
        self.symbols = bytes(alphabet.find(byte) + 1 for byte in range(256))
        # The last state has no transitions. Parsing starts there and returns after an unseen byte.
        transitions = [*build_suffix_automaton(sample.translate(self.symbols)), {}]
        n_cells = len(alphabet) // 64 + 1
        self.start = (len(transitions) - 1) * n_cells
        symbols = np.fromiter(chain.from_iterable(transitions), np.int64)
        bits = (
            np.repeat(
                np.arange(len(transitions)) * n_cells * 64, list(map(len, transitions))
            )
            + symbols
        )
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32
        )
        self.targets = np.append(targets[np.argsort(bits)] * n_cells, np.int32(0))
        self.masks = np.zeros(len(transitions) * n_cells, np.uint64)
        np.add.at(self.masks, bits >> 6, np.uint64(1) << (bits & 63).astype(np.uint64))
        self.stops = np.cumsum(np.bitwise_count(self.masks), dtype=np.int32)
        self.restarts = np.full(256, self.start, np.int32)
        self.restarts[list(transitions[0])] = [
            target * n_cells for target in transitions[0].values()
        ]
        # A phrase is encoded as an offset into the sample or, failing that, as a literal byte.
        self.bits_per_phrase = math.log2(len(sample) + 256)

    def _advance(
        self, states: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume ``rows`` in order and return each block's end state and new phrase count."""
        n_transitions = np.zeros(len(states), np.int16)
        for symbols in rows:
            cells = states + (symbols >> 6).astype(np.intp)
            shifted_masks = self.masks.take(cells) >> (symbols & 63)
            has_transition = (shifted_masks & 1).astype(bool)
            targets = self.targets.take(
                self.stops.take(cells) - np.bitwise_count(shifted_masks)
            )
            states = np.where(has_transition, targets, self.restarts.take(symbols))
            n_transitions += has_transition
        return states, len(rows) - n_transitions

    def count_phrases(self, interleaved: bytes, continuations: np.ndarray) -> list[int]:
        """Count the phrases that start in each block.

        ``interleaved`` holds the first byte of every block, then the second, and so on. A block in
        ``continuations`` starts in a state predicted from the end of the previous block. If the
        prediction was wrong, the block is reparsed, but only until the two parses converge.
        """
        encoded = interleaved.translate(self.symbols)
        rows = np.frombuffer(encoded, np.uint8).reshape(BLOCK_BYTES, -1)
        start_states = np.full(rows.shape[1], self.start, np.int32)
        start_states[continuations] = self._advance(
            start_states, rows[-_WARMUP_BYTES:]
        )[0][continuations - 1]
        end_states, phrase_counts = (
            array.tolist() for array in self._advance(start_states, rows)
        )
        masks, stops, targets = map(memoryview, (self.masks, self.stops, self.targets))
        restarts = self.restarts.tolist()

        def step(state: int, symbol: int) -> tuple[int, int]:
            cell = state + (symbol >> 6)
            if (shifted_mask := masks[cell] >> (symbol & 63)) & 1:
                return targets[stops[cell] - shifted_mask.bit_count()], 0
            return restarts[symbol], 1

        for block, predicted in zip(
            continuations.tolist(), start_states[continuations].tolist(), strict=True
        ):
            actual = end_states[block - 1]
            for offset in range(block, len(encoded), len(end_states)):
                if predicted == actual:
                    break
                predicted, predicted_count = step(predicted, encoded[offset])
                actual, actual_count = step(actual, encoded[offset])
                phrase_counts[block] += actual_count - predicted_count
            else:
                end_states[block] = actual
        return phrase_counts


def _code_lengths(
    parsers: Sequence[PhraseParser], texts: Sequence[bytes]
) -> np.ndarray:
    lengths = np.array([len(text) for text in texts])
    padding = -lengths % BLOCK_BYTES
    padded = b"".join(
        text + bytes(n) for text, n in zip(texts, padding.tolist(), strict=True)
    )
    interleaved = np.frombuffer(padded, np.uint8).reshape(-1, BLOCK_BYTES).T.tobytes()
    text_ids = np.repeat(np.arange(len(texts)), (lengths + padding) // BLOCK_BYTES)
    continuations = np.flatnonzero(text_ids[1:] == text_ids[:-1]) + 1
    block_counts = (
        parser.count_phrases(interleaved, continuations) for parser in parsers
    )
    # No sample contains a zero byte, so each padding byte was counted as one phrase.
    n_phrases = np.column_stack(
        [np.bincount(text_ids, counts) - padding for counts in block_counts]
    )
    return n_phrases * [parser.bits_per_phrase for parser in parsers]


class LanguageModel:
    """A normalised training sample for each language, plus ``holdout`` texts for calibration.

    Every worker builds its own automata from the samples.
    """

    def __init__(
        self,
        samples: Mapping[str, bytes],
        holdout: Mapping[str, Sequence[bytes]] | None = None,
    ):
        self.samples = dict(sorted(samples.items()))
        self.held_back = dict(holdout or {})

    def code_lengths(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the bits needed to encode each normalised text (row) in each language (column)."""
        return _code_lengths(self._parsers, texts)

    def predict_batch(self, texts: pa.Array) -> list[np.ndarray]:
        valid_texts = {
            row: normalize(text)
            for row, text in enumerate(texts.to_pylist())
            if any(map(str.isalpha, text))
        }
        language = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
        entropy = np.full(len(texts), None)
        score, familiarity = np.zeros((2, len(texts)))
        if valid_texts and self.samples:
            rows = list(valid_texts)
            bits = self.code_lengths(list(valid_texts.values()))
            lengths = np.array([len(text) for text in valid_texts.values()])
            min_bits = bits.min(axis=1)
            best_index = bits.argmin(axis=1)
            language[rows] = np.array(list(self.samples), object)[best_index]
            # Exclude the last phrase, which ends because the text does and so carries no signal.
            phrase_bits = np.array(
                [parser.bits_per_phrase for parser in self._parsers]
            )[best_index]
            entropy[rows] = rate = (min_bits - phrase_bits) / lengths
            lang_rate, noise_rate = self._scales[best_index].T
            adjusted_rate = rate - _SPARE_PHRASES * phrase_bits / lengths
            familiarity[rows] = np.clip(
                (noise_rate - adjusted_rate) / (noise_rate - lang_rate), 0, 1
            )
            score[rows] = familiarity[rows] / np.exp2(min_bits[:, None] - bits).sum(
                axis=1
            )
        return [language, score, entropy, familiarity]

    @cached_property
    def _parsers(self) -> list[PhraseParser]:
        return [PhraseParser(sample) for sample in self.samples.values()]

    @cached_property
    def _scales(self) -> np.ndarray:
        """Bits per byte of each language's holdout texts, and of the same bytes shuffled."""
        scales = np.tile(_DEFAULT_CALIBRATION, (len(self.samples), 1))
        for scale, language, parser in zip(
            scales, self.samples, self._parsers, strict=True
        ):
            if text := b"".join(self.held_back.get(language, ())):
                shuffled = np.random.default_rng(0).permutation(
                    np.frombuffer(text, np.uint8)
                )
                lang_rate, noise_rate = _code_lengths(
                    [parser], [text, shuffled.tobytes()]
                )[:, 0] / len(text)
                if noise_rate - lang_rate > parser.bits_per_phrase / math.sqrt(
                    len(text)
                ):
                    scale[:] = lang_rate, noise_rate
        return scales


def fit_language_model(
    labelled_docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    rows_per_language: int = 80,
    max_rows: int = 2400,
) -> LanguageModel:
    """Fit a model on at most ``rows_per_language`` texts per language and ``max_rows`` in total.

    With many languages, ``max_rows`` is split equally among them, and having more languages than
    ``max_rows`` raises a ``ValueError``. Texts are sampled by hash, so duplicates count once and
    row order has no effect. Within the sample, texts over ``LONG_TEXT_BYTES`` are selected last.
    Texts are never truncated. Rows with a null language or no letters are skipped; if none remain,
    the model has no languages. Other columns are ignored.
    """
    texts = labelled_docs.select(
        F.col(lang_col).cast("string"), sanitize_text(text_col)
    )
    texts = texts.toDF("lang", "text").filter(F.col("lang").isNotNull())
    texts = texts.filter(F.col("text").rlike(_LETTER)).withColumn(
        "draw", F.xxhash64("text")
    )
    lang_counts = texts.groupBy("lang").agg(
        F.approx_count_distinct("draw").alias("texts")
    )
    lang_counts = materialize(lang_counts, "language-sizes")
    if not (
        row_limit := min(rows_per_language, max_rows // max(1, lang_counts.count()))
    ):
        raise ValueError(
            f"{lang_col} has more than {max_rows} values, so raise max_rows"
        )

    # Sample only about twice as many texts as needed, so the window below processes few rows.
    is_sampled = (F.col("draw") / 2.0**64 + 0.5) * F.col("texts") <= 2 * row_limit + 32
    length_penalty = F.greatest(F.octet_length("text"), F.lit(LONG_TEXT_BYTES))
    rank_window = Window.partitionBy("lang").orderBy(length_penalty, "draw", "text")
    sampled = (
        lookup(texts, lang_counts, ["lang"], "draw", "inner")
        .filter(is_sampled)
        .select("lang", "draw", "text")
        .distinct()
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= row_limit)
    )
    train = defaultdict(list)
    holdout = defaultdict(list)
    for lang, rank, text in sorted(sampled.select("lang", "place", "text").collect()):
        (train if rank % CALIBRATION_STRIDE else holdout)[lang].append(normalize(text))
    samples = {
        lang: b"".join(parts).replace(b"  ", b" ") for lang, parts in train.items()
    }
    return LanguageModel(samples, holdout)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``bits_per_byte`` and ``familiarity``, based on the full text.

    The prediction is the language that encodes the text in the fewest bits, with ties broken by
    name, and ``bits_per_byte`` is the corresponding cross entropy. ``familiarity`` is 1 if that is
    as low as for the language's holdout texts, and 0 if it is as high as for their shuffled bytes.
    ``score`` is ``familiarity`` times the prediction's probability among the model's languages.

    A text that is null or has no letters gets ``und``, 0, null and 0, as does every text if the
    model has no languages. Duplicate rows are preserved, and empty input gives empty output. Other
    columns pass through, nulls included, but any named like an output column are replaced.
    """
    return with_batch_columns(
        docs, sanitize_text(text_col), model.predict_batch, _SCHEMA
    )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    lang_col: str = "lang",
    min_familiarity: float = 0.5,
) -> DataFrame:
    """Keep rows in one of the model's languages, filling a null ``lang_col`` with the prediction.

    By default a text is kept if it is closer to its predicted language than to noise, even if
    several languages tie. Null and empty texts and others without letters are dropped, and a model
    with no languages drops only those. Duplicate rows are kept or dropped together, and empty input
    gives empty output. All columns pass through regardless of name, and ``lang_col`` is added if it
    is missing.
    """
    if lang_col not in docs.columns:
        docs = docs.withColumn(lang_col, F.lit(None).cast("string"))
    if not model.samples:
        return docs.filter(sanitize_text(text_col).rlike(_LETTER))
    packed = docs.select(
        F.struct("*").alias("document"), sanitize_text(text_col).alias("text")
    )
    document = F.col("document")
    with_lang = document.withField(
        lang_col, F.coalesce(document[lang_col], "lang_pred")
    )
    # A filter would make Catalyst run the model twice, so rejected rows become null arrays instead.
    accepted = F.when(F.col("familiarity") >= min_familiarity, F.array(with_lang))
    return identify_languages(packed, model).select(F.inline(accepted))
