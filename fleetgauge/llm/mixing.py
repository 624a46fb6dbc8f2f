"""Mix sources to target weights with hash-based sampling, using only DataFrame operations.

Each document gets a sampling hash (``draw``) of its ID and text. A source's target consists of full
epochs plus a remainder, which is filled by the documents with the lowest hashes. To find the
threshold without sorting, sizes are aggregated into a histogram on the leading bits of the hash.
Only the bucket containing the cutoff is refined on the next bits, until it holds a single hash.

A larger budget only raises the thresholds, so the mixes for different budgets are nested.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.tables import lookup, materialize_with_row_ids
from fleetgauge.llm.texts import sanitize_text
from fleetgauge.sources.folders import drop_materialized, materialize

DRAW_BITS = 60
BUCKET_BITS = 10

Weights = Mapping[str | None, float] | Sequence[float]

# Use decimal weights so that sums do not depend on row order.
_WEIGHT = "decimal(28, 15)"
# Source join keys are prefixed so that the null source still matches in joins and sorts last.
_NAMED, _UNNAMED = "0", "1"
# Row IDs from ``materialize_with_row_ids`` store the partition ID above this many low bits.
_ROW_BITS = 33


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = F.lit(
            [_UNNAMED if name is None else f"{_NAMED}{name}" for name in weights]
        )
        weight_map = F.map_from_arrays(
            keys, F.lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight", F.zeroifnull(F.try_element_at(weight_map, "source"))
        )
    # Keep the sorted sources distributed; only per-partition row counts are collected.
    sorted_df = materialize_with_row_ids(
        materialize(sources, "mix-sources").orderBy("source"), "mix-order"
    )
    partition_id = F.shiftright("row", _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate((sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0)
    )
    row_index = F.lit(offsets)[partition_id] + F.col("row") % (1 << _ROW_BITS)
    weight_array = F.lit([float(weight) for weight in weights])
    return sorted_df.withColumn("weight", weight_array[row_index % len(weights)]).drop(
        "row"
    )


def _target_word_count(sources: DataFrame, budget: float, max_epochs: float) -> Column:
    """Allocate ``budget`` words by weight, redistributing the excess from capped sources."""
    weight = F.col("weight").cast("double")
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap < weight * words_per_weight
        n_capped, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.zeroifnull(F.sum(F.when(is_capped, F.col("source_size")))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return F.least(cap, weight * words_per_weight)
        words_per_weight = (budget - max_epochs * capped_size) / float(uncapped_weight)
        prev_n_capped = n_capped


def find_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash threshold per ``source`` and ``tier`` whose sample is closest to ``wanted``.

    ``wanted`` must be less than the source's total size. Each pass reads only the rows in the
    previous pass's boundary buckets, and each window partition holds just one histogram.
    """
    results, materialized_dfs = [], []
    rows = doc_sizes.filter("size > 0").select(
        "source", "draw", "size", F.lit(0).alias("parent")
    )
    targets = targets.select("source", "tier", "wanted", F.lit(0).alias("parent"))
    keys = ["source", "parent"]
    for shift in range(DRAW_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        buckets = rows.groupBy(*keys, F.shiftright("draw", shift).alias("bucket")).agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        size_below = F.sum("size").over(
            Window.partitionBy(*keys).orderBy("bucket")
        ) - F.col("size")
        boundaries = materialize(
            buckets.withColumn("below", size_below)
            .join(targets, keys)
            .withColumn("wanted", F.col("wanted") - F.col("below"))
            .filter("wanted >= 0 AND wanted < size"),
            "mix-boundaries",
        )
        threshold = F.col("low") + (2 * F.col("wanted") >= F.col("size")).cast("long")
        results.append(
            boundaries.filter("low = high").withColumn("threshold", threshold)
        )
        targets = boundaries.filter("low < high")
        if targets.isEmpty():
            break
        targets = targets.select(
            "source", "tier", "wanted", F.col("bucket").alias("parent")
        )
        rows = rows.withColumn("parent", F.shiftright("draw", shift))
        pending_buckets = targets.select(*keys).distinct()
        rows = materialize(
            lookup(rows, pending_buckets, keys, "draw", "inner"), "mix-boundary-rows"
        )
        drop_materialized(*materialized_dfs)
        materialized_dfs = [rows]
    drop_materialized(*materialized_dfs)
    return reduce(DataFrame.unionByName, results).select("source", "tier", "threshold")


class SourceMix:
    """Computes how many times to sample each document so that every source approaches its target.

    ``weights`` maps sources to weights; unlisted sources get weight 0. A sequence of weights is
    assigned round-robin to the sources in code point order, nulls last. ``budgets`` are ascending
    multiples of the corpus size, and each is allocated by weight. A target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed to the other sources.
    Documents are never split, so a source misses its rounded target by at most half a document; on
    a tie, the document is included. Results are deterministic for a given ``seed``, regardless of
    partitioning.

    Document size is given by ``size``, such as a token count column, and defaults to the number of
    words in the full text, split on ASCII whitespace. Null or negative sizes and null or empty
    texts count as 0, and sources of size 0 are not sampled. A null source is treated as its own
    source, and rows with a null ID are hashed by their text. Duplicate rows each count toward the
    size and are sampled together. Empty input produces no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        budgets: Sequence[float] = (1.0,),
        max_epochs: float = 2,
        seed: int = 0,
        size: Column | None = None,
        id_col: str = "doc_id",
        source_col: str = "source",
        text_col: str = "text",
    ):
        weight_values = weights.values() if isinstance(weights, Mapping) else weights
        if not weights or not budgets or min(*weight_values, *budgets, max_epochs) < 0:
            raise ValueError(
                "a mix needs weights and a budget, and none of them is negative"
            )
        if any(lower > higher for lower, higher in pairwise(budgets)):
            raise ValueError("the budgets must rise")
        self._docs, self._id_col = docs, id_col
        source_name = F.col(source_col).cast("string")
        text = sanitize_text(text_col)
        self._keys = [
            F.coalesce(F.concat(F.lit(_NAMED), source_name), F.lit(_UNNAMED)).alias(
                "source"
            ),
            sampling_hash(F.col(id_col), text, seed).alias("draw"),
        ]
        size = F.regexp_count(text, F.lit(r"\S+")) if size is None else size
        size = F.greatest(size.cast("long"), F.lit(0)).alias("size")
        self._sized = materialize(
            docs.select(F.col(id_col).alias("id"), *self._keys, size), "mix-sizes"
        )
        sources = self._sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = _with_weights(sources, weights).withColumn(
            "weight", F.col("weight").cast(_WEIGHT)
        )
        self._rules = self._fit(
            materialize(sources, "mix-weights"), budgets, max_epochs
        )

    def _fit(
        self, sources: DataFrame, budgets: Sequence[float], max_epochs: float
    ) -> DataFrame:
        """Return one row per source, with each tier's target, full epochs and hash threshold."""
        total = sources.agg(F.sum("source_size")).first()[0] or 0
        targets = F.array(
            *(
                _target_word_count(sources, budget * total, max_epochs)
                for budget in budgets
            )
        )
        target_words = F.round("target").cast("long")
        size = F.greatest("source_size", F.lit(1))
        tiers = sources.select(
            "*", F.posexplode(targets).alias("tier", "target")
        ).withColumns(
            {
                "passes": F.call_function("div", target_words, size),
                "wanted": target_words % size,
            }
        )
        thresholds = find_thresholds(self._sized, tiers.filter("wanted > 0"))
        rule = F.struct(
            "tier", "target", "passes", F.zeroifnull("threshold").alias("threshold")
        )
        rules = tiers.join(thresholds, ["source", "tier"], "left").groupBy(
            "source", "source_size"
        )
        return materialize(
            rules.agg(F.sort_array(F.collect_list(rule)).alias("tiers")), "mix-rules"
        )

    def _with_copies(self, rows: DataFrame) -> DataFrame:
        def count_copies(rule: Column) -> Column:
            return rule["passes"] + (F.col("draw") < rule["threshold"]).cast("long")

        rows_with_rules = lookup(rows, self._rules, ["source"], "draw", "inner")
        return rows_with_rules.withColumn("copies", F.transform("tiers", count_copies))

    def ledger(self) -> DataFrame:
        """Return each row's ID, ``size``, ``source_size`` and per-budget ``targets``/``copies``.

        The texts are not rescanned, and all other input columns are dropped regardless of name.
        """
        return self._with_copies(self._sized).select(
            F.col("id").alias(self._id_col),
            "size",
            "source_size",
            F.col("tiers.target").alias("targets"),
            "copies",
        )

    def documents(self) -> DataFrame:
        """Return the mix for the largest budget, one row per document and zero-based ``epoch``.

        ``tier`` is the index of the first budget that includes the copy, so ``tier <= k`` selects
        the mix for ``budgets[k]``. Other columns pass through; existing ``epoch`` and ``tier``
        columns are overwritten.
        """
        doc_struct = F.struct("*").alias("document")
        rows = self._with_copies(self._docs.select(doc_struct, *self._keys))
        rows = rows.withColumn("taken", F.array_max("copies")).filter("taken > 0")
        rows = rows.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.col("taken") - 1))
        )
        tier = F.size(F.filter("copies", lambda copies: copies <= F.col("epoch")))
        tagged_doc = (
            F.col("document").withField("epoch", F.col("epoch")).withField("tier", tier)
        )
        return rows.select(tagged_doc.alias("document")).select("document.*")


def sampling_hash(doc_id: Column, text: Column, seed: int) -> Column:
    """Return a document's sampling hash, uniformly distributed in [0, 2 ** ``DRAW_BITS``)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 64 - DRAW_BITS)
