"""Detect PII by bootstrapping from context, using only DataFrame operations.

Identifiers recognised by their format are the seeds. The surrounding words become context patterns,
and a pattern that mostly matches known identifiers of one kind propagates that kind to its other
values. Those in turn support further patterns (Riloff and Jones, 1999; Agichtein and Gravano, 2000).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.pii_mentions import find_mentions
from fleetgauge.llm.tables import join_on_key, lookup
from fleetgauge.llm.texts import document_key, sanitize_text
from fleetgauge.sources.folders import drop_materialized, materialize

# Confidences are stored as decimals so that their sums do not depend on row order.
_CONFIDENCE_TYPE = "decimal(7, 6)"
# The normal quantile for a confidence level of 95 percent.
_Z_SCORE = 1.96


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the Wilson lower bound on a pattern's precision, which penalises small samples."""
    margin = _Z_SCORE * F.sqrt(
        successes * (trials - successes) / trials + _Z_SCORE**2 / 4
    )
    return (successes + _Z_SCORE**2 / 2 - margin) / (trials + _Z_SCORE**2)


def score_patterns(graph: DataFrame, instances: DataFrame) -> DataFrame:
    """Return each ``pattern``'s most likely ``kind`` and the ``confidence`` that its values have it.

    ``graph`` has one row per distinct ``pattern`` and ``value``, so duplicate text adds no support.
    """
    support_by_kind = (
        lookup(graph, instances, ["value"], "pattern")
        .groupBy("pattern", "kind")
        .agg(
            F.sum("confidence").cast("double").alias("support"),
            F.count("*").alias("values"),
        )
    )
    best = support_by_kind.groupBy("pattern").agg(
        F.max(F.struct("support", "kind")).alias("best"),
        F.sum("values").alias("values"),
    )
    confidence = _wilson_lower_bound(F.col("best.support"), F.col("values"))
    return best.select(
        "pattern", "best.kind", confidence.cast(_CONFIDENCE_TYPE).alias("confidence")
    )


def _select_best_instances(candidates: DataFrame) -> DataFrame:
    best = candidates.groupBy("value").agg(
        F.max(F.struct("confidence", "kind")).alias("best")
    )
    return materialize(
        best.select("value", "best.kind", "best.confidence"), "pii-instances"
    )


def bootstrap_instances(
    graph: DataFrame, seeds: DataFrame, generations: int, min_confidence: float
) -> DataFrame:
    """Return ``value``, ``kind`` and ``confidence`` for the ``seeds`` and values learned from them.

    Seeds have confidence 1, and a learned value takes the confidence of its best pattern. To limit
    semantic drift, bootstrapping stops after at most ``generations`` iterations.
    """
    instances = _select_best_instances(
        seeds.withColumn("confidence", F.lit(1).cast(_CONFIDENCE_TYPE))
    )
    for _ in range(generations):
        trusted_patterns = score_patterns(graph, instances).filter(
            F.col("confidence") >= min_confidence
        )
        trusted_patterns = materialize(trusted_patterns, "pii-patterns")
        candidates = lookup(
            graph, trusted_patterns, ["pattern"], "value", "inner"
        ).drop("pattern")
        previous, instances = instances, _select_best_instances(
            instances.unionByName(candidates)
        )
        converged = (
            len({df.agg(F.sum("confidence")).first() for df in (previous, instances)})
            == 1
        )
        drop_materialized(previous, trusted_patterns)
        if converged:
            break
    return instances


def detect_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    generations: int = 3,
    min_confidence: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a ``pii`` column with each span's start, end, kind, confidence and ``learned`` flag.

    Offsets are in code points, end exclusive, and spans are sorted by offset. Email addresses, IPv4
    addresses, card numbers and international phone numbers are detected by format. Everything else
    is learned from context or from ``seeds``, whose ``value`` and ``kind`` can introduce new kinds.
    A seed is matched literally and generalises to values of the same shape: addresses, long or
    short numbers and codes, capitalised word sequences or single words. Seeds and learned values
    are reported unless they overlap a span detected by format. Ties between kinds go to the name
    that sorts last.

    Texts are scanned in full regardless of length; null or empty texts have no spans. Duplicate
    rows are preserved but add no evidence, and rows with a null or non-unique id get the spans of
    their own text. Seeds with a null field, or without a letter or digit, are ignored. Empty input
    gives empty output. Other columns pass through, but an existing ``pii`` column is replaced.
    """
    key = document_key(id_col, text_col)
    texts = docs.select(key.alias("key"), sanitize_text(text_col).alias("text"))
    user_seeds = None if seeds is None else seeds.select("value", "kind").dropna()
    mentions = materialize(find_mentions(texts, user_seeds), "pii-mentions")
    graph = mentions.select(F.explode("patterns").alias("pattern"), "value").distinct()
    graph = materialize(graph, "pii-graph")
    format_matches = mentions.filter(F.col("kind").isNotNull())
    all_seeds = format_matches.select("value", "kind")
    if user_seeds is not None:
        all_seeds = all_seeds.union(user_seeds)
    instances = bootstrap_instances(graph, all_seeds, generations, min_confidence)

    candidates = mentions.filter(F.col("kind").isNull()).drop("kind")
    learned = lookup(candidates, instances, ["value"], "key", "inner")
    span = F.struct(
        "start",
        "end",
        "kind",
        F.coalesce(F.col("confidence").cast("double"), F.lit(1.0)).alias("confidence"),
        F.col("confidence").isNotNull().alias("learned"),
    )
    by_document = format_matches.unionByName(learned, allowMissingColumns=True).groupBy(
        "key"
    )
    spans = materialize(
        by_document.agg(F.sort_array(F.collect_set(span)).alias("pii")), "pii-spans"
    )
    # Unlike the spans, these intermediate tables contain raw PII values.
    drop_materialized(mentions, graph, instances)
    return join_on_key(docs, key, spans, "left").withColumn(
        "pii", F.coalesce("pii", F.array())
    )
