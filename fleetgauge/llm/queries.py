"""Queries that run the corpus operators with production settings on an input directory's tables.

Most queries return one row per document or vector. Large outputs such as token ids and span lists
are reduced to SHA-256 digests, so that two runs are cheap to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.byte_bpe import encode_texts
from fleetgauge.llm.collocations import mine_collocations
from fleetgauge.llm.decontamination import Decontaminator
from fleetgauge.llm.embedding_dedup import dedupe_embeddings
from fleetgauge.llm.language_id import fit_language_model, identify_languages
from fleetgauge.llm.licenses import scan_licenses
from fleetgauge.llm.lm_scoring import score_documents
from fleetgauge.llm.mixing import SourceMix
from fleetgauge.llm.periodic_runs import find_periodic_runs
from fleetgauge.llm.pii import detect_pii
from fleetgauge.llm.pii_mentions import SEED_PATTERNS
from fleetgauge.llm.secret_scan import BASE_RULES, scan_secrets
from fleetgauge.llm.simhash import find_simhash_groups
from fleetgauge.llm.token_counts import count_tokens
from fleetgauge.llm.vocabularies import resolve_tokenizer_path
from fleetgauge.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 4096
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGETS = (0.5, 1.0, 1.5)


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(input_dir, name))


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the held-out fold. Null ids are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(2)


def _count(values: Column | str) -> Column:
    return F.size(values).cast("long")


def _digest(values: Column, separator: str) -> Column:
    return F.sha2(F.array_join(values, separator), 256)


def _span_summary_columns(
    spans: Column, base: Column, kinds: Sequence[str]
) -> list[Column]:
    """Return per-kind counts and a digest of ``base`` spans, and all spans as ``kind:start:end``."""

    def format_spans(span_array: Column) -> Column:
        return F.transform(
            span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )

    def count_by_kind(kind: str) -> Column:
        return _count(F.filter(base, lambda s: s["kind"] == kind)).alias(f"n_{kind}")

    return [
        *map(count_by_kind, kinds),
        _digest(format_spans(base), ",").alias("base_sha256"),
        F.array_join(format_spans(spans), ",").alias("spans"),
    ]


def token_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those exceeding a 4,096-token context window."""
    counts = count_tokens(
        read_input(spark, input_dir, "documents"), resolve_tokenizer_path(PIECE_MODEL)
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def document_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's licence labels, phrase match positions and best match score."""
    scanned = scan_licenses(read_input(spark, input_dir, "documents"))
    all_matches = F.col("licenses")
    phrase_matches = F.filter(all_matches, lambda match: match["form"] == "phrase")

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        _count(phrase_matches).alias("n_base"),
        F.array_min(phrase_matches["start"]).alias("first_word"),
        F.array_max(phrase_matches["start"]).alias("last_word"),
        format_labels(phrase_matches).alias("base_labels"),
        format_labels(all_matches).alias("labels"),
        F.coalesce(F.array_max(all_matches["score"]), F.lit(0.0)).alias("score"),
    )


def lattice_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document with word and subword language models trained on six of seven folds."""
    docs = read_input(spark, input_dir, "documents")
    scored = score_documents(
        docs, resolve_tokenizer_path(PIECE_MODEL), train=~held_out(7)
    )
    return scored.withColumn("trained", ~F.col("trained")).withColumnRenamed(
        "trained", "held_out"
    )


def token_digests() -> list[Column]:
    """Return columns for the token count and the digests of ``token_ids`` and ``decoded``."""
    return [
        _count("token_ids").alias("n_tokens"),
        _digest(F.col("token_ids").cast("array<string>"), " ").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def byte_bpe_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode each document with the byte-level vocabulary and decode it again."""
    docs = read_input(spark, input_dir, "documents")
    encoded = encode_texts(docs, resolve_tokenizer_path(BYTE_RANKS), round_trip=True)
    return encoded.select("doc_id", *token_digests())


def embedding_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vector's same-label matches at a 0.98 cosine threshold and its group's first vector."""
    return dedupe_embeddings(read_input(spark, input_dir, "embeddings"), threshold=0.98)


def simhash_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate group."""
    groups = find_simhash_groups(read_input(spark, input_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    decontaminator = Decontaminator(read_input(spark, input_dir, "benchmark"))
    return decontaminator.measure(read_input(spark, input_dir, "documents")).select(
        "doc_id",
        "n_words",
        _count("hit_words").alias("n_hit"),
        _count("item_ids").alias("n_items"),
        _digest(F.col("item_ids"), ",").alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    docs = read_input(spark, input_dir, "documents").withColumn("held_out", held_out(4))
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~F.col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise each document's PII spans, ordered by kind and then by position."""
    kinds = list(SEED_PATTERNS)

    def filter_by_kind(kind: str) -> Column:
        return F.filter("pii", lambda span: span["kind"] == kind)

    scanned = detect_pii(read_input(spark, input_dir, "documents"))
    scanned = scanned.withColumn("pii", F.concat(*map(filter_by_kind, kinds)))
    base = F.filter("pii", lambda span: ~span["learned"])
    return scanned.select("doc_id", *_span_summary_columns(F.col("pii"), base, kinds))


def document_secrets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise the credentials found in each document, ordered by position."""
    kinds = [rule.kind for rule in BASE_RULES]
    scanned = scan_secrets(read_input(spark, input_dir, "documents"))
    base = F.filter("secrets", lambda span: span["kind"].isin(kinds))
    return scanned.select(
        "doc_id", *_span_summary_columns(F.col("secrets"), base, kinds)
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix of 150 percent of the corpus.

    Source weights cycle through 5, 2 and 1, and each source is capped at two epochs. The last two
    columns cover the nested 50 and 100 percent mixes, for shorter training runs.
    """
    docs = read_input(spark, input_dir, "documents")
    words_at_50, words_at_100, words_at_150 = (
        F.col("size") * F.col("copies")[i] for i in range(len(MIX_BUDGETS))
    )
    allocations = SourceMix(docs, MIX_WEIGHTS, MIX_BUDGETS, max_epochs=2).ledger()
    return allocations.select(
        "doc_id",
        "size",
        "source_size",
        F.element_at("targets", -1).alias("target"),
        words_at_150.alias("taken"),
        words_at_50.alias("taken_at_50"),
        words_at_100.alias("taken_at_100"),
    )


def phrase_collocations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language with up to five words and 100+ occurrences."""
    docs = read_input(spark, input_dir, "documents")
    return mine_collocations(docs, min_count=100, max_words=5, top=2000).drop("cut")


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Return each document's longest periodic run, with digests of its runs and collapsed text."""

    def format_run(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")
        )

    # Runs are sorted by start and period, so taking the first breaks ties in length by that order.
    longest_index = F.array_position("runs.length", F.array_max("runs.length")).cast(
        "int"
    )
    docs_with_runs = find_periodic_runs(docs, min_length=6, min_repeats=4)
    return docs_with_runs.withColumn(
        "longest", F.element_at("runs", longest_index)
    ).select(
        "doc_id",
        _count("runs").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        _digest(F.transform("runs", format_run), "").alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
