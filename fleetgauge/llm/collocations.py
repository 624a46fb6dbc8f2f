"""Mine collocations: phrases whose words co-occur far more often than expected by chance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.phrase_counts import count_phrases
from fleetgauge.llm.tables import lookup
from fleetgauge.llm.texts import UNDETERMINED_LANGUAGE, sanitize_text
from fleetgauge.operators.numbering import with_row_number
from fleetgauge.sources.folders import drop_materialized, materialize

# Phrase boundaries: punctuation and line breaks.
BREAKS = r"[.,;:!?\x0A-\x0D]"
SCORE_UNIT = 1000


def _as_decimal(column: str) -> Column:
    return F.col(column).cast("decimal(19, 0)")


def _split_part_counts(counts: DataFrame) -> DataFrame:
    """Return one row per phrase, split position (``cut``) and ``part``, with the part's count.

    Position 0 yields only the empty left part, whose count is the total number of words.
    """
    words, cut = F.split("phrase", " "), F.col("cut")
    sides = [F.slice(words, 1, cut), F.slice(words, cut + 1, F.size(words))]
    parts = (
        counts.filter(F.col("phrase").contains(" "))
        .withColumnRenamed("count", "a")
        .withColumn("cut", F.explode(F.sequence(F.lit(0), F.size(words) - 1)))
        .select("*", F.posexplode(F.array(*sides)).alias("side", "part"))
        .filter((cut > 0) | (F.col("side") == 0))
        .withColumn("part", F.array_join("part", " "))
    )
    part_counts = counts.withColumnRenamed("phrase", "part")
    return lookup(parts, part_counts, ["group", "part"], "phrase", "inner")


def _find_weakest_splits(parts: DataFrame, max_words: int) -> DataFrame:
    def get_part_count(cut: int, side: int) -> Column:
        return F.max(
            F.when((F.col("cut") == cut) & (F.col("side") == side), F.col("count"))
        )

    def score_split(cut: int) -> Column:
        left, right = f"l{cut}", f"r{cut}"
        observed = _as_decimal("a") * _as_decimal("n") * SCORE_UNIT
        expected = _as_decimal(left) * _as_decimal(right)
        score = F.call_function("div", observed, expected).alias("score")
        fields = (
            score,
            F.lit(cut).alias("cut"),
            F.col(left).alias("l"),
            F.col(right).alias("r"),
        )
        return F.when(F.isnotnull(left), F.struct(*fields))

    cuts = range(1, max_words)
    phrases = parts.groupBy("group", "phrase", "a").agg(
        get_part_count(0, 0).alias("n"),
        *(get_part_count(cut, 0).alias(f"l{cut}") for cut in cuts),
        *(get_part_count(cut, 1).alias(f"r{cut}") for cut in cuts),
    )
    phrases = phrases.withColumn(
        "weakest", F.array_min(F.array(*map(score_split, cuts)))
    )
    return phrases.select("group", "phrase", "a", "n", "weakest.*")


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    top: int = 2000,
    absorbed_percent: int = 100,
    breaks: str = BREAKS,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return the ``top`` highest-scoring collocations for each ``lang``.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times, counting
    overlapping occurrences. A-Z is lowercased, words are split on ASCII whitespace, and no phrase
    spans a match of ``breaks``. A ``phrase`` that occurs ``a`` times among ``n`` words is split
    into two parts that occur ``l`` and ``r`` times. Its ``score`` is 1000 * a * n / (l * r),
    computed exactly and rounded down, at the split position ``cut`` that minimizes it (the first
    on ties). A phrase is dropped if a longer frequent phrase subsumes it, accounting for at least
    ``absorbed_percent`` percent of its occurrences. ``rank`` starts at 1 and orders by score
    descending, then count descending, then the phrase in byte order.

    Texts are never truncated, and null or empty texts have no words. A null language becomes
    ``und``. Duplicate rows are counted separately. Other columns are ignored regardless of name,
    and empty input gives empty output.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError(
            "a collocation has at least two words and occurs at least once"
        )
    lang = F.when(F.isnull(lang_col), UNDETERMINED_LANGUAGE).otherwise(
        sanitize_text(lang_col)
    )
    texts = docs.select(lang.alias("group"), sanitize_text(text_col).alias("text"))
    counts = materialize(
        count_phrases(texts, min_count, max_words, breaks), "phrase-counts"
    )
    parts = materialize(_split_part_counts(counts), "phrase-parts")
    drop_materialized(counts)
    # Counts never increase as a phrase grows, so if any longer phrase subsumes it, a one-word
    # extension at its start or end does too.
    subsumed = parts.filter(100 * F.col("a") >= absorbed_percent * F.col("count"))
    subsumed = subsumed.select("group", F.col("part").alias("phrase")).distinct()
    phrases = _find_weakest_splits(parts, max_words).join(
        subsumed, ["group", "phrase"], "left_anti"
    )
    ranked = with_row_number(
        phrases, ["group"], [F.desc("score"), F.desc("a"), "phrase"], "rank"
    )
    ranked = ranked.filter(F.col("rank") <= top).withColumnRenamed("group", "lang")
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score", "cut")
