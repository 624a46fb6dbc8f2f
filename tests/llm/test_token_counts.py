import weakref

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from fleetgauge.llm import queries
from fleetgauge.llm.token_counts import BpeTokenCounter, count_tokens
from fleetgauge.llm.vocabularies import read_sentencepiece_model
from fleetgauge.llm.workers import WordCache
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, random_text


@pytest.fixture(scope="module")
def library(piece_model):
    return SentencePieceProcessor(model_file=piece_model)


@pytest.fixture(scope="module")
def counter(spark, piece_model):
    return BpeTokenCounter(read_sentencepiece_model(spark, piece_model))


def test_counts_match_sentencepiece_for_edge_case_and_long_texts(
    spark, piece_model, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 100_000),
        random_text(2, 30_000).replace(" ", ""),
    ]
    rows = collect_sorted(
        count_tokens(documents(spark, texts), piece_model).drop("text")
    )
    assert [row.n_tokens for row in rows] == [
        len(library.encode(t or "")) for t in texts
    ]
    assert [row.n_bytes for row in rows] == [len((t or "").encode()) for t in texts]


@settings(max_examples=500, deadline=None)
@given(text=st.text() | st.text(" ▁\n\r\t;)}aeinth-=é語🙂"))
def test_counts_match_sentencepiece_for_arbitrary_text(counter, library, text):
    assert counter.count(text) == len(library.encode(text))


def test_query_counts_tokens_for_every_document(spark, small_dir, library):
    texts = dict(
        queries.read_input(spark, small_dir, "documents")["doc_id", "text"].collect()
    )
    expected_counts = {
        doc_id: len(library.encode(text or "")) for doc_id, text in texts.items()
    }
    rows = queries.token_counts(spark, small_dir).collect()
    assert {r.doc_id: (r.n_tokens, r.over_limit) for r in rows} == {
        doc_id: (n, n > 4096) for doc_id, n in expected_counts.items()
    }


def test_rejects_model_with_pieces_spanning_words(spark, piece_model):
    model = read_sentencepiece_model(spark, piece_model)
    model.pieces.add(piece="of▁the")
    with pytest.raises(ValueError, match="span words"):
        BpeTokenCounter(model)


def test_cache_is_bounded_and_returns_correct_counts(counter):
    cache = WordCache(counter.count_segment, capacity=3)
    words = ["a", "bb", "ccc", "dddd", "a", "e" * 100]
    assert [cache[word] for word in words] == [
        counter.count_segment(word) for word in words
    ]
    assert set(cache) == {"dddd", "a"}


def test_counter_is_freed_after_use_without_cyclic_gc(spark, piece_model):
    counter = BpeTokenCounter(read_sentencepiece_model(spark, piece_model))
    counter.count("some words")
    counter_ref = weakref.ref(counter)
    del counter
    assert counter_ref() is None
