"""Score documents by their marginal probability over all subword segmentations.

Pieces never cross word boundaries, so a document's lattice is the concatenation of its word
lattices, and its log probability is the sum of the word log probabilities.
"""

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.lattice import PieceLattice
from fleetgauge.llm.tables import materialize_with_row_ids
from fleetgauge.llm.texts import sanitize_text
from fleetgauge.llm.vocabularies import read_sentencepiece_model
from fleetgauge.llm.workers import with_batch_columns, prepare_workers, share
from fleetgauge.sources.folders import materialize

# End-of-document token. It is whitespace, so it cannot collide with a word.
END = "\n"


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a batch's distinct tokens, plus the token and document index of each occurrence."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    words = word_lists.flatten()
    doc_indices = pc.list_parent_indices(word_lists)
    is_nonempty = pc.not_equal(words, "")
    tokens = pa.concat_arrays([words.filter(is_nonempty), pa.repeat(END, len(texts))])
    tokens = tokens.dictionary_encode()
    doc_indices = np.append(doc_indices.filter(is_nonempty), np.arange(len(texts)))
    return tokens.dictionary, tokens.indices.to_numpy(), doc_indices


def _to_piece_format(tokens: pa.Array) -> pa.Array:
    """Prefix every token except ``END`` with a space, to match the piece vocabulary."""
    tokens = tokens.cast(pa.string())
    return pc.if_else(
        pc.equal(tokens, END), tokens, pc.binary_join_element_wise("", tokens, " ")
    )


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, token_ids, doc_indices = _tokenize(batch["text"])
        train_ids = token_ids[
            batch["trained"].to_numpy(zero_copy_only=False)[doc_indices]
        ]
        counts = [
            np.bincount(ids, minlength=len(tokens)) for ids in (token_ids, train_ids)
        ]
        yield pa.record_batch([tokens, *counts], ["token", "seen", "count"])


def _token_counts(texts: DataFrame) -> DataFrame:
    """Count each ``token`` across all texts (``seen``) and in the training texts (``count``)."""
    prepare_workers(texts.sparkSession)
    partial = texts.mapInArrow(_count_batches, "token string, seen long, count long")
    return partial.groupBy("token").agg(
        F.sum("seen").alias("seen"), F.sum("count").alias("count")
    )


def _run_em_step(
    lattice: PieceLattice, prior: PieceLattice, counts: DataFrame
) -> PieceLattice:
    """Run one expectation-maximization step. The prior adds an average pseudocount of 1 a piece."""
    shared_lattice = share(counts.sparkSession, lattice)

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected = np.zeros(len(shared_lattice.value.pieces))
        for batch in batches:
            words = _to_piece_format(batch["token"])
            word_counts = batch["count"].to_numpy()
            expected += shared_lattice.value.expected_counts(words, word_counts)
        yield pa.record_batch(
            {"piece": np.flatnonzero(expected), "uses": expected[expected != 0]}
        )

    train_counts = counts.filter("count > 0").select("token", "count")
    partial = train_counts.mapInArrow(run_e_step, "piece long, uses double")
    totals = partial.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    weights = prior.probabilities * len(prior.pieces)
    weights[totals["piece"].to_numpy()] += totals["uses"].to_numpy()
    return PieceLattice(prior.pieces, weights)


def _summarize_token_counts(counts: DataFrame, head_bytes: int) -> tuple[int, int, int]:
    """Return the total and distinct training token counts and the minimum frequency to broadcast.

    Tokens are bucketed by the bit length of their frequency. Buckets are selected for broadcast
    in descending frequency order while their cumulative size fits in ``head_bytes``.
    """
    buckets = counts.groupBy(F.length(F.bin("seen")).alias("digits")).agg(
        F.sum(F.octet_length("token") + 16).alias("bytes"),
        F.sum("count").alias("tokens"),
        F.count_if(F.col("count") > 0).alias("types"),
    )
    buckets = sorted(buckets.collect(), reverse=True)
    sizes = np.cumsum([b.bytes for b in buckets])
    cutoff_bits = max(
        (b.digits for b, size in zip(buckets, sizes) if size > head_bytes), default=0
    )
    return (
        sum(b.tokens for b in buckets),
        sum(b.types for b in buckets),
        1 << cutoff_bits,
    )


class _Scorer:
    """Computes per-document statistics map-side. Only rare-token counts need a later join."""

    SCHEMA = (
        "n_tokens long, score double, known long, log_counts double, rare array<string>"
    )

    def __init__(self, lattice: PieceLattice, head: pa.Table):
        self.lattice = lattice
        self.head_tokens = head["token"].combine_chunks().cast(pa.string())
        # Append a sentinel for tokens missing from the head table, which map to index -1.
        self.head_counts = np.append(head["count"].to_numpy(), 0)

    def score_batch(self, texts: pa.Array) -> list:
        tokens, token_ids, doc_indices = _tokenize(texts)
        idx = pc.index_in(tokens, self.head_tokens).fill_null(-1).to_numpy()
        counts = self.head_counts[idx]
        log_probs = self._likelihoods[idx]
        is_rare = idx < 0
        log_probs[is_rare] = self.lattice.log_likelihoods(
            _to_piece_format(tokens.filter(is_rare))
        )

        def sum_per_doc(values: np.ndarray) -> np.ndarray:
            return np.bincount(doc_indices, values[token_ids], len(texts))

        rare_positions = np.flatnonzero(is_rare[token_ids])
        rare_positions = rare_positions[
            np.argsort(doc_indices[rare_positions], kind="stable")
        ]
        offsets = np.searchsorted(
            doc_indices[rare_positions], np.arange(len(texts) + 1)
        )
        return [
            np.bincount(doc_indices, minlength=len(texts)),
            sum_per_doc(log_probs) / math.log(10),
            sum_per_doc(counts > 0).astype(np.int64),
            sum_per_doc(np.log10(counts + 1)),
            pa.ListArray.from_arrays(offsets, tokens.take(token_ids[rare_positions])),
        ]

    @cached_property
    def _likelihoods(self) -> np.ndarray:
        return np.append(
            self.lattice.log_likelihoods(_to_piece_format(self.head_tokens)), 0
        )


def score_documents(
    docs: DataFrame,
    model_path: str,
    train: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    em_steps: int = 2,
    head_bytes: int = 8 << 20,
) -> DataFrame:
    """Score every row with language models trained on the rows where ``train`` is true.

    Text is tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end token.
    The pieces and their initial weights come from the SentencePiece model at ``model_path``.
    ``em_steps`` EM iterations fit the weights to the training texts; the pieces stay fixed.
    The output columns are:

    - the ID, and ``trained``, which is false where ``train`` is null;
    - ``score``, the log10 probability of the text marginalized over all segmentations;
    - ``base_score``, its log10 probability under a word unigram model with add-one smoothing;
    - ``n_tokens``, the number of tokens in the text;
    - ``n_known``, how many of those tokens occur in the training set;
    - ``train_tokens``, the total number of training tokens.

    Word counts are exact. Up to ``head_bytes`` of the most frequent words are broadcast and the
    rest are joined, which keeps hot keys out of the join. The split does not affect the result.

    Null or empty text contains only the end token, and texts and words are never truncated.
    Duplicate rows and rows with null or duplicate IDs are each counted and scored. With no
    training rows, the model's initial weights are used. Other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    is_train = F.lit(True) if train is None else train.eqNullSafe(True)
    texts = docs.select(F.col(id_col), is_train, sanitize_text(text_col)).toDF(
        "id", "trained", "text"
    )
    counts = materialize(_token_counts(texts.drop("id")), "token-counts")
    train_tokens, vocab_size, min_frequency = _summarize_token_counts(
        counts, head_bytes
    )
    is_frequent = F.col("seen") >= min_frequency

    lattice = prior = PieceLattice.from_model(
        read_sentencepiece_model(docs.sparkSession, model_path)
    )
    for _ in range(em_steps):
        lattice = _run_em_step(lattice, prior, counts)
    scorer = _Scorer(
        lattice, counts.filter(is_frequent).select("token", "count").toArrow()
    )
    scored = with_batch_columns(texts, F.col("text"), scorer.score_batch, scorer.SCHEMA)
    scored = materialize_with_row_ids(scored.drop("text"), "lattice-scores")

    rare_counts = (
        scored.select("row", F.explode("rare").alias("token"))
        .join(counts.filter(~is_frequent & (F.col("count") > 0)), "token")
        .select(
            "row",
            F.lit(1).alias("known"),
            F.log10(F.col("count") + 1).alias("log_counts"),
        )
    )
    totals = (
        rare_counts.union(scored.select(*rare_counts.columns))
        .groupBy("row")
        .agg(F.sum("known").alias("n_known"), F.sum("log_counts").alias("numerator"))
    )
    denominator = F.col("n_tokens") * math.log10(train_tokens + vocab_size + 1)
    return scored.join(totals, "row").select(
        F.col("id").alias(id_col),
        "trained",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("numerator") - denominator).alias("base_score"),
        "score",
    )
