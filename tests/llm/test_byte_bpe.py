from hashlib import sha256
from itertools import chain

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm import queries
from fleetgauge.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteCodec,
    decode_tokens,
    encode_texts,
)
from fleetgauge.llm.vocabularies import read_ranks
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, random_text

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def library(spark, byte_ranks):
    return make_tiktoken_encoding(read_ranks(spark, byte_ranks))


@pytest.fixture(scope="module")
def codec(spark, byte_ranks):
    return ByteCodec(read_ranks(spark, byte_ranks))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(
    spark, tokenizer_dir, name
):
    path = f"{tokenizer_dir}/{name}"
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 100_000),
        random_text(2, 5_000).replace(" ", ""),
    ]
    rows = collect_sorted(
        decode_tokens(encode_texts(documents(spark, texts), path), path)
    )
    encode = make_tiktoken_encoding(read_ranks(spark, path)).encode_ordinary
    assert [row.token_ids for row in rows] == [encode(text or "") for text in texts]
    assert [bytes(row.decoded) for row in rows] == [
        (text or "").encode() for text in texts
    ]


@settings(max_examples=500, deadline=None)
@given(text=st.text() | st.text(" \n\r\t\x1c\x85\xa0'stlrev1٣.!é語🙂"))
def test_arbitrary_text_matches_tiktoken_and_round_trips(codec, library, text):
    ids, decoded = codec.round_trip_batch(pa.array([text]))
    assert ids.to_pylist() == [library.encode_ordinary(text)]
    assert decoded.to_pylist() == [text.encode()]


def test_code_point_splitting_matches_tiktoken(codec, library):
    code_points = chain(range(0xD800), range(0xE000, 0x40000))
    text = "".join(f"{chr(code)}'s" for code in code_points)
    (ids,) = codec.encode_batch(pa.array([text]))
    assert ids.equals(pa.array([library.encode_ordinary(text)], ids.type))


def test_lowest_rank_merges_first_and_leftmost_on_ties():
    codec = ByteCodec(
        SINGLE_BYTE_RANKS | {b"bc": 300, b"ab": 400, b"aa": 500, b"xyz": 600}
    )
    (ids,) = codec.encode_batch(pa.array(["abc", "aaa", "xyz", "xyzx"]))
    assert ids.to_pylist() == [[97, 300], [500, 97], [600], list(b"xyzx")]


def test_out_of_vocabulary_ids_decode_to_null(spark, byte_ranks):
    id_lists = [[64, 65], [], None, [64, None], [-1], [50_256], [127]]
    encoded = spark.createDataFrame(
        list(enumerate(id_lists)), "n int, token_ids array<long>"
    )
    decoded = [
        row.decoded for row in collect_sorted(decode_tokens(encoded, byte_ranks))
    ]
    assert decoded == [b"ab", b"", None, None, None, None, b"\xc3"]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteCodec({b"a": 0})


def test_query_returns_token_count_and_hashes_per_document(spark, small_dir, library):
    docs = collect_sorted(queries.read_input(spark, small_dir, "documents"))
    for doc, row in zip(
        docs, collect_sorted(queries.byte_bpe_round_trip(spark, small_dir)), strict=True
    ):
        ids = library.encode_ordinary(doc.text)
        digests = [
            sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), doc.text)
        ]
        assert tuple(row) == (doc.doc_id, len(ids), *digests)
