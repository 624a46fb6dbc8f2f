"""Detect benchmark text in a corpus with a prefix-filtered set join, using only DataFrame APIs.

Each window of a benchmark item is a set of shingles, ordered by ascending corpus frequency. A
document must contain all of them to contain the window, so the prefix is just the rarest shingle.
Documents are joined on those prefixes only, the shingle's offset locates the window in the
document, and the words at that position are verified by exact match. A window shared by many items,
such as an instruction, is searched for once; its items are looked up afterwards, once per matching
document.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.tables import (
    is_broadcastable,
    join_on_key,
    lookup,
    materialize_with_row_ids,
    anti_join_on_key,
)
from fleetgauge.llm.texts import count_words, document_key, sanitize_text, extract_words
from fleetgauge.sources.folders import materialize

# Maximum number of 64-bit rows in the bitmap filter, regardless of benchmark size.
BITMAP_FILTER_SLOTS = 1 << 20


def _shingle_hash(start: Column, width: int) -> Column:
    """Hash up to ``width`` elements of the ``words`` column, beginning at index ``start``."""
    return F.xxhash64(*(F.get("words", start + offset) for offset in range(width)))


def _windows(items: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct ``item_id`` and ``window`` pairs, with windows as space-joined words."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    window = F.array_join(F.slice("words", F.col("start"), window_words), " ")
    exploded = items.filter(F.size("words") > 0).withColumn("start", F.explode(starts))
    return exploded.select("item_id", window.alias("window")).distinct()


def _window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Explode windows into rows of ``window``, its ``length``, ``offset`` and ``shingle``."""
    tokenized = (
        windows.select("window").distinct().withColumn("words", F.split("window", " "))
    )
    offsets = F.sequence(
        F.lit(0), F.greatest(F.size("words") - shingle_words, F.lit(0))
    )
    return tokenized.withColumn("offset", F.explode(offsets)).select(
        "window",
        F.size("words").alias("length"),
        "offset",
        _shingle_hash(F.col("offset"), shingle_words).alias("shingle"),
    )


def _prefilter_shingles(
    texts: DataFrame, widths: Sequence[int], targets: DataFrame
) -> DataFrame:
    """Add ``at`` and ``shingle`` for each text position that may match a shingle in ``targets``.

    A bounded-size bitmap filter discards nearly all other positions before any shuffle.
    """
    slot = F.shiftrightunsigned("shingle", 6) % BITMAP_FILTER_SLOTS
    bit = F.expr("shiftleft(1L, int(shingle & 63))")
    bitmap = targets.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits"))
    # Outer explodes keep Catalyst from inferring filters that would tokenize each text again.
    positions = texts.select("*", F.posexplode_outer("words").alias("at", "word")).drop(
        "word"
    )
    shingles = [_shingle_hash(F.col("at"), width) for width in widths]
    shingle = shingles[0] if len(shingles) == 1 else F.explode_outer(F.array(*shingles))
    in_bitmap = (slot == F.col("slot")) & (F.col("bits").bitwiseAND(bit) != 0)
    return positions.withColumn("shingle", shingle).join(
        F.broadcast(bitmap), in_bitmap, "left_semi"
    )


def _select_prefix_shingles(
    texts: DataFrame, widths: Sequence[int], shingles: DataFrame
) -> DataFrame:
    """Select the shingle with the lowest corpus frequency for each window."""
    counts = (
        _prefilter_shingles(texts.select("words"), widths, shingles)
        .groupBy("shingle")
        .count()
    )
    with_counts = lookup(
        shingles, materialize(counts, "shingle-counts"), ["shingle"], "window"
    )
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)), "shingle", "offset")).alias(
        "rarest"
    )
    prefixes = with_counts.groupBy("window", "length").agg(rarest)
    return prefixes.select("window", "length", "rarest.shingle", "rarest.offset")


def _search(
    texts: DataFrame, windows: DataFrame, window_words: int, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the texts containing any of the ``windows``, and a ``window`` to ``window_no`` lookup.

    Each matching text has ``key``, ``n_words``, ``hit_words`` and the ``window_nos`` found in it.
    """
    shingles = materialize(
        _window_shingles(windows, shingle_words), "benchmark-shingles"
    )
    width_rows = (
        shingles.select(F.least("length", F.lit(shingle_words))).distinct().collect()
    )
    widths = sorted(width for (width,) in width_rows) or [shingle_words]
    prefixes = materialize_with_row_ids(
        _select_prefix_shingles(texts, widths, shingles),
        "benchmark-prefixes",
        "window_no",
    )

    # Each candidate carries only the words a window at its position could span, not the full text.
    context_start = F.greatest(F.col("at") - window_words + 1, F.lit(0))
    candidates = _prefilter_shingles(texts, widths, prefixes).select(
        "key",
        "shingle",
        "at",
        F.size("words").alias("n_words"),
        context_start.alias("first"),
        F.slice("words", context_start + 1, 2 * window_words - 1).alias("nearby"),
    )
    if not is_broadcastable(prefixes):
        # The salted join reads the candidates twice, which would tokenize every text again.
        candidates = materialize(candidates, "sieved-places")
    start = F.col("at") - F.col("offset")
    length = F.col("length")
    in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    span = F.when(
        in_bounds,
        F.array_join(F.slice("nearby", start - F.col("first") + 1, length), " "),
    )
    hit_indices = F.flatten(F.collect_set(F.sequence(start, start + length - 1)))
    overlaps = (
        lookup(candidates, prefixes, ["shingle"], "key", "inner")
        .filter(span == F.col("window"))
        .groupBy("key", "n_words")
        .agg(
            F.sort_array(F.array_distinct(hit_indices)).alias("hit_words"),
            F.collect_set("window_no").alias("window_nos"),
        )
    )
    return overlaps, prefixes.select("window", "window_no")


def _with_item_ids(overlaps: DataFrame, window_items: DataFrame) -> DataFrame:
    """Replace ``window_nos`` with the sorted ``item_ids`` of the items containing those windows."""
    exploded = overlaps.select("key", F.explode("window_nos").alias("window_no"))
    joined = lookup(exploded, window_items, ["window_no"], "key", "inner")
    items = joined.groupBy("key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return overlaps.drop("window_nos").join(items, "key")


class Decontaminator:
    """Measures or removes the overlap of documents with a benchmark of ``item_id`` and ``text``.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. A
    document word is a hit if it lies within an occurrence of a window. A document is contaminated
    if it has at least one hit and at least ``min_percent`` of its words are hits. ``shingle_words``
    and tie-breaking between equally rare shingles affect performance only, not the result.

    Texts of any length are searched in full. A null or empty text, on either side, has no words.
    Duplicate items count once, and an item with a null id produces hits but is not listed.
    Duplicate documents are preserved, and those with a null or non-unique id are each evaluated on
    their own text. An empty benchmark leaves all documents clean, and empty input gives empty
    output. Other document columns pass through, but any named like an output column are replaced.
    """

    def __init__(
        self,
        benchmark: DataFrame,
        window_words: int = 13,
        min_percent: float = 5,
        shingle_words: int = 3,
    ):
        if min(window_words, shingle_words) < 1:
            raise ValueError("windows and shingles need at least one word")
        words = extract_words(sanitize_text("text")).alias("words")
        self.items = benchmark.select(
            F.col("item_id").cast("string").alias("item_id"), words
        )
        self.window_words = window_words
        self.shingle_words = shingle_words
        self.min_percent = min_percent

    def measure(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Add ``n_words``, ``hit_words`` (0-based indices), ``item_ids`` and ``contaminated``."""
        overlaps, window_ids = self._search(docs, id_col, text_col)
        window_items = lookup(
            self._windows, window_ids, ["window"], "item_id", "inner"
        ).drop("window")
        overlaps = materialize(overlaps.drop("n_words"), "overlaps")
        overlaps = materialize(
            _with_item_ids(overlaps, materialize(window_items, "window-owners")),
            "overlap-items",
        )
        with_counts = docs.withColumn("n_words", count_words(sanitize_text(text_col)))
        joined = join_on_key(
            with_counts, document_key(id_col, text_col), overlaps, "left"
        )
        array_cols = {
            name: F.coalesce(name, F.array()) for name in ("hit_words", "item_ids")
        }
        return joined.withColumns(array_cols).withColumn(
            "contaminated", self._contaminated()
        )

    def clean(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Drop contaminated rows and return the rest unchanged."""
        overlaps, _ = self._search(docs, id_col, text_col)
        keys = overlaps.filter(self._contaminated()).select("key")
        return anti_join_on_key(
            docs, document_key(id_col, text_col), materialize(keys, "contaminated")
        )

    @cached_property
    def _windows(self) -> DataFrame:
        return materialize(_windows(self.items, self.window_words), "benchmark-windows")

    def _search(
        self, docs: DataFrame, id_col: str, text_col: str
    ) -> tuple[DataFrame, DataFrame]:
        texts = docs.select(
            document_key(id_col, text_col), extract_words(sanitize_text(text_col))
        )
        texts = texts.toDF("key", "words")
        return _search(texts, self._windows, self.window_words, self.shingle_words)

    def _contaminated(self) -> Column:
        n_hits = F.size("hit_words").cast("long")
        n_words = F.col("n_words").cast("long")
        return (n_hits > 0) & (100 * n_hits >= self.min_percent * n_words)
