from hashlib import sha256

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetgauge.llm.byte_bpe import decode_tokens
from tests.llm.corpus import count_rows, collect_sorted, random_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = random_text(100, 30)
# Dummy password, not a real credential.
LEAKED_SECRET = " password: xxxxxxxx"


def planted(spark):
    texts = {
        n: random_text(n, 400, "ta re mi" if n % 2 else "ol un ik") for n in range(20)
    }
    texts |= {
        20: None,
        21: "12 34 !!!",
        22: texts[3],
        23: f"{texts[5]} more",
        25: f"{random_text(25, 100, 'ta re mi')} {PASSAGE}",
        27: f"{random_text(27, 50_000, 'ta re mi')} {PASSAGE}",
        29: random_text(29, 100, "ta re mi") + LEAKED_SECRET,
    }
    rows = [
        (n, t, "aa" if n % 2 else "bb", None, t and len(t)) for n, t in texts.items()
    ]
    unknown_lang_row = (30, "да не то ли", None, None, 11)
    return texts, spark.createDataFrame([*rows, rows[0], unknown_lang_row], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, tokenizer_dir):
    path = tmp_path_factory.mktemp("corpus")
    planted(spark)[1].write.parquet(f"{path}/documents.parquet")
    benchmark_df = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(
    spark, folder, byte_ranks
):
    texts, _ = planted(spark)
    expected = {n: texts[n] for n in [*range(20), 27]} | {
        29: texts[29].replace(LEAKED_SECRET, " [REDACTED]")
    }
    rows = collect_sorted(decode_tokens(corpus_pipeline.run(spark, folder), byte_ranks))
    assert [(row.doc_id, row.decoded.decode()) for row in rows] == list(
        expected.items()
    )
    assert all(row.decoded_sha256 == sha256(row.decoded).hexdigest() for row in rows)


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [1, 1, None]),
        ("simhash_near_dedup", [1, 3]),
        ("benchmark_decontamination", [1, 1, 3, None, None]),
        ("secret_scan", [1, 1, 3, None, None]),
        ("byte_bpe", [1, 1, 3, None, None]),
    ],
)
def test_stages_handle_nulls_duplicates_column_conflicts_and_empty_input(
    spark, folder, name, kept
):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [(1, "ta re", "aa", "web", 5)] * 2 + [(3, "", "aa", None, 0), (None,) * 5]
    docs = spark.createDataFrame([*rows, (None, "ta re", None, None, None)], SCHEMA)
    extra_cols = dict.fromkeys(
        ["score", "key", "original", "token_ids", "n_tokens"], F.lit("extra")
    )
    result_df = stage(spark, docs.withColumns(extra_cols), folder)
    assert sorted((row.doc_id for row in result_df.collect()), key=str) == kept
    if name != "byte_bpe":
        expected_df = docs.fillna({"lang": "aa"}) if name == "language_id" else docs
        assert result_df.dtypes == docs.dtypes and set(count_rows(result_df)) <= set(
            count_rows(expected_df)
        )
    empty_df = stage(spark, docs.limit(0), folder)
    assert empty_df.dtypes == result_df.dtypes and empty_df.collect() == []


def test_unlabelled_corpus_drops_only_texts_without_letters(spark, folder):
    docs = planted(spark)[1].withColumn("lang", F.lit(None).cast("string"))
    filtered_df = corpus_pipeline.keep_identified(spark, docs, folder)
    assert {row[0] for row in count_rows(docs) - count_rows(filtered_df)} == {20, 21}


def test_redaction_recomputes_n_chars(spark, folder):
    redacted_df = corpus_pipeline.remove_secrets(spark, planted(spark)[1], folder)
    assert all(
        row.n_chars == (row.text and len(row.text)) for row in redacted_df.collect()
    )
