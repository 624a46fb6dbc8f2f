"""Extract definite and candidate PII mentions from text, along with their context words.

The regexes use possessive quantifiers and only match from the start of a character run. They find
the same spans as their plain equivalents, but in linear time and without deep recursion.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.tables import lookup
from fleetgauge.sources.folders import materialize

_EMAIL_LOCAL_PART = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r" ?[\[(]dot[\])] ?"

# Kinds recognised by format alone. Their matches seed the bootstrap.
SEED_PATTERNS = {
    "email": _EMAIL_LOCAL_PART + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Addresses (plain or obfuscated), numbers and codes. These count as PII only in the right context.
CANDIDATE_PATTERNS = {
    "address": _EMAIL_LOCAL_PART
    + rf"(?:@|{_AT})[A-Za-z0-9-]++(?:(?:\.|{_DOT})[A-Za-z0-9-]++)*+",
    "code": (
        r"(?<![A-Za-z0-9])[+(]?(?:[A-Z]{1,4}-|[A-Za-z]{0,4}+)[0-9]"
        # Require four more digits nearby, so that ordinary numbers never produce rows.
        r"(?=(?:[A-Za-z()./: -]{0,6}+[0-9]){4})[A-Za-z0-9]*+"
        r"(?:[-./:]{1,2}[A-Za-z0-9]++|(?<=[0-9])(?:\) ?| \(?)[0-9][A-Za-z0-9]*+)*+"
    ),
}
# Regexes for the remaining shapes. These are very common in ordinary text, and a context pattern
# only yields values of its own shape, so each is scanned only if a supplied seed has that shape.
_TOKEN = r"[\p{L}\p{N}_]"
_START = f"(?<!{_TOKEN})"
_CAPITALISED = rf"\p{{Lu}}{_TOKEN}*+(?:['-]{_TOKEN}++)*+"
_SHORT_CODE = rf"{_START}(?=[\p{{L}}_]*+-?[0-9]){_TOKEN}++(?:[-./:]{_TOKEN}++)*+"
EXTRA_SHAPE_PATTERNS = {
    "short number": _SHORT_CODE,
    "short code": _SHORT_CODE,
    "name": f"{_START}{_CAPITALISED}(?: {_CAPITALISED})*+",
    "word": f"{_TOKEN}++",
}
_KNOWN_VALUE_PREFIX = "given "
_PREFILTER_PATTERN = r"[0-9@]|[\[(]at[\])]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_TWO_WORDS = r"^(?:\P{L}*+\p{L}++){0,2}"


def classify_shape(value: Column) -> Column:
    digit_count = F.length(F.regexp_replace(value, "[^0-9]", ""))
    numeric_shape = F.when(value.rlike(r"\p{L}"), "code").otherwise("number")
    return (
        F.when(value.rlike(f"@|{_AT}"), "address")
        .when(digit_count >= 5, numeric_shape)
        .when(digit_count > 0, F.concat(F.lit("short "), numeric_shape))
        .when(value.rlike(r"^\p{Lu}"), "name")
        .otherwise("word")
    )


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(char: Column, index_from_right: Column) -> Column:
        product = char.cast("int") * (1 + index_from_right % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "ip", value.rlike(rf"^(?:{_OCTET}\.){{3}}{_OCTET}$"))
        .when(kind == "card", F.length(digits).between(13, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when(kind == "code", F.length(digits) >= 5)
        .when(kind.isin(*EXTRA_SHAPE_PATTERNS), classify_shape(value) == kind)
        .otherwise(True)
    )


def _context_patterns(before: Column, value: Column, after: Column) -> Column:
    """Build patterns such as ``call me <number>`` from up to two words and the value's shape."""
    slot = F.concat(F.lit("<"), classify_shape(value), F.lit(">"))
    left, right = (
        F.regexp_extract_all(F.lower(c), F.lit(r"\p{L}+"), 0) for c in (before, after)
    )
    far_left, near_left = (F.try_element_at(left, F.lit(index)) for index in (-2, -1))
    near_right, far_right = (F.try_element_at(right, F.lit(index)) for index in (1, 2))
    space = F.lit(" ")
    patterns = F.array(
        F.concat(near_left, space, slot),
        F.concat(far_left, space, near_left, space, slot),
        F.concat(near_left, space, slot, space, near_right),
        F.concat(slot, space, near_right, space, far_right),
    )
    return F.array_compact(patterns)


def _scan_patterns(texts: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Return one row per text and ``kind``, with its ``pattern`` and the matching ``values``."""
    scans = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.lit(pattern).alias("pattern"),
            F.regexp_extract_all("text", F.lit(pattern), 0).alias("values"),
        )
        for kind, pattern in patterns.items()
    ]
    return texts.select("key", "text", F.inline(F.array(*scans)))


def _scan_literals(texts: DataFrame, known_values: DataFrame) -> DataFrame:
    """Scan for literal ``known_values``, returning the same schema as ``_scan_patterns``.

    Each value is only searched for in texts that contain its rarest token among the known values.
    """

    def explode_tokens(column: str) -> Column:
        tokens = F.regexp_extract_all(column, F.lit(f"{_TOKEN}+"), 0)
        return F.explode(F.array_distinct(tokens)).alias("token")

    value_tokens = known_values.select("value", explode_tokens("value"))
    value_tokens = lookup(
        value_tokens, value_tokens.groupBy("token").count(), ["token"], "value"
    )
    rarest_token = F.min_by("token", F.struct("count", -F.length("token"), "token"))
    anchors = materialize(
        value_tokens.groupBy("value").agg(rarest_token.alias("token")), "pii-anchors"
    )
    anchor_hits = lookup(
        texts.select("key", explode_tokens("text")), anchors, ["token"], "key", "inner"
    )
    candidate_pairs = materialize(
        anchor_hits.select("key", "value").distinct(), "pii-sought"
    )
    escaped = F.regexp_replace("value", r"([^\p{L}\p{N}])", r"\\$1")
    pattern = F.concat(F.lit(_START), escaped, F.lit(f"(?!{_TOKEN})"))
    return texts.join(candidate_pairs, "key").select(
        "key",
        "text",
        F.concat(F.lit(_KNOWN_VALUE_PREFIX), "value").alias("kind"),
        pattern.alias("pattern"),
        F.regexp_extract_all("text", pattern, 0).alias("values"),
    )


def _explode_matches(scans: DataFrame) -> DataFrame:
    """Return one row per match, with ``end`` computed as a running sum of gap and match lengths.

    ``before`` and ``after`` hold the two nearest words at any distance, looking no further than
    the second match on that side.
    """

    def get_at_offset(column: str, offset: int) -> Column:
        return F.get(column, F.col("at") + offset)

    gap = get_at_offset("gaps", 0)
    before = F.concat_ws(
        "",
        get_at_offset("values", -2),
        get_at_offset("gaps", -1),
        get_at_offset("values", -1),
        gap,
    )
    after = F.concat_ws(
        "",
        get_at_offset("gaps", 1),
        get_at_offset("values", 1),
        get_at_offset("gaps", 2),
        get_at_offset("values", 2),
    )
    match_window = Window.partitionBy("key", "kind").orderBy("at")
    return (
        scans.filter(F.size("values") > 0)
        .select(
            "key", "kind", "values", F.split("text", F.col("pattern")).alias("gaps")
        )
        .select("*", F.posexplode("values").alias("at", "value"))
        .select(
            "key",
            "kind",
            "at",
            "value",
            (F.length(gap) + F.length("value")).alias("advance"),
            F.reverse(F.regexp_extract(F.reverse(before), _TWO_WORDS, 0)).alias(
                "before"
            ),
            F.regexp_extract(after, _TWO_WORDS, 0).alias("after"),
        )
        .distinct()
        .repartition("key")
        .withColumn("end", F.sum("advance").over(match_window))
    )


def _with_name_variants(matches: DataFrame) -> DataFrame:
    """Add a variant of each name without its first word, which may be a title or start a sentence."""
    first, rest = (F.get(F.split("value", " ", 2), index) for index in (0, 1))
    shortened = F.struct(rest.alias("value"), F.concat("before", first).alias("before"))
    is_multiword_name = (F.col("kind") == "name") & rest.isNotNull()
    variants = F.array_compact(
        F.array(F.struct("value", "before"), F.when(is_multiword_name, shortened))
    )
    return matches.select("key", "kind", "end", "after", F.inline(variants))


def find_mentions(texts: DataFrame, known_values: DataFrame | None = None) -> DataFrame:
    """Find identifiers recognised by format, plus candidates that do not overlap them.

    ``texts`` has columns ``key`` and ``text``. Returns ``key``, ``start``, ``end``, ``value``, its
    context ``patterns``, and ``kind``, which is null for candidates. Every whole-token occurrence
    of a ``value`` in ``known_values`` is a candidate, as is any other value of the same shape.
    Rows with the same key are deduplicated.
    """
    scans = _scan_patterns(
        texts.filter(F.col("text").rlike(_PREFILTER_PATTERN)),
        SEED_PATTERNS | CANDIDATE_PATTERNS,
    )
    if known_values is not None:
        scans = scans.union(_scan_literals(texts, known_values))
        shapes = {
            shape
            for (shape,) in known_values.select(classify_shape(F.col("value")))
            .distinct()
            .collect()
        }
        if extra_patterns := {
            shape: EXTRA_SHAPE_PATTERNS[shape]
            for shape in EXTRA_SHAPE_PATTERNS
            if shape in shapes
        }:
            scans = scans.union(_scan_patterns(texts, extra_patterns))
    kind = F.when(F.col("kind").isin(*SEED_PATTERNS), F.col("kind"))
    valid_matches = _with_name_variants(
        _explode_matches(scans).filter(_is_valid(F.col("kind"), F.col("value")))
    )
    valid_matches = valid_matches.withColumns(
        {"kind": kind, "start": F.col("end") - F.length("value")}
    )
    is_seed = F.col("kind").isNotNull()
    doc_window = Window.partitionBy("key")
    prev_seed_end = F.max(F.when(is_seed, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps_seed = (prev_seed_end > F.col("start")) | (next_seed_start < F.col("end"))
    patterns = _context_patterns(F.col("before"), F.col("value"), F.col("after"))
    return (
        valid_matches.withColumn("wanted", is_seed | ~overlaps_seed.eqNullSafe(True))
        .filter("wanted")
        .select("key", "kind", "start", "end", "value", patterns.alias("patterns"))
    )
