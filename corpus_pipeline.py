"""Turn raw documents into token ids for training: ``corpus_pipeline.py INPUT_DIR OUTPUT_DIR``.

Each stage takes the Spark session, the previous stage's output and the input directory. Its result
is written to Parquet and read back, so losing an executor recomputes at most part of one stage.

Every stage processes texts without truncation, drops columns outside the ``documents`` schema
regardless of name, accepts nulls in any column and returns an empty DataFrame for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.byte_bpe import encode_texts
from fleetgauge.llm.decontamination import Decontaminator
from fleetgauge.llm.language_id import drop_unidentified, fit_language_model
from fleetgauge.llm.queries import BYTE_RANKS, held_out, read_input, token_digests
from fleetgauge.llm.secret_scan import redact_secrets
from fleetgauge.llm.simhash import drop_near_duplicates
from fleetgauge.llm.vocabularies import resolve_tokenizer_path
from fleetgauge.session import build_session
from fleetgauge.sources.editions import OutputFolder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters (including null and empty) or match no trained language.

    All other rows are kept, including duplicates and ties between languages, and a null ``lang`` is
    filled with the prediction. Without training labels, only texts with no letters are dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_unidentified(docs, fit_language_model(docs.filter(~held_out(4))))


def keep_first_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest id (nulls last).

    Exact duplicates form one group, as do all null and empty texts. Id ties are broken by content.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the words overlap with the benchmark.

    The threshold is inclusive. Null and empty texts are kept, and duplicate rows are kept or
    dropped together.
    """
    decontaminator = Decontaminator(read_input(spark, sf_dir, "benchmark"))
    return decontaminator.clean(docs.select(*DOCUMENT_COLUMNS))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` for the redacted texts.

    All rows are kept, including duplicates, and null, empty and secret-free texts are unchanged.
    Secrets that overlap or start at the same offset share one placeholder.
    """
    redacted = redact_secrets(
        docs.select(*DOCUMENT_COLUMNS, F.col("text").alias("original"))
    )
    n_chars = F.coalesce(
        F.when(F.col("text") != F.col("original"), F.length("text")), "n_chars"
    )
    return redacted.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded bytes.

    Null and empty texts have no ids, duplicate rows are preserved, and tied merges apply leftmost
    first.
    """
    encoded = encode_texts(docs, resolve_tokenizer_path(BYTE_RANKS), round_trip=True)
    return encoded.select("doc_id", *token_digests(), "lang", "source", "token_ids")


STAGES = [
    ("language_id", keep_identified),
    ("simhash_near_dedup", keep_first_of_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", remove_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, publish each output and return the final one."""
    docs = read_input(spark, sf_dir, "documents")
    with OutputFolder.for_job(
        spark, "corpus_pipeline", output_dir
    ).new_edition() as edition:
        for name, stage in STAGES:
            docs = edition.write(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "input_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir", help="the folder in which each stage's table is published"
    )
    arguments = parser.parse_args()
    run(build_session("corpus_pipeline"), arguments.input_dir, arguments.output_dir)
