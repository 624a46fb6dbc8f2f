"""Small test corpora and shared helpers. All text is synthetic."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.llm.tables import BROADCAST_BYTES_SETTING

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "two words",
    "  Leading  and trailing   spaces  ",
    "Windows;\r\nline ends\r\n\r\n\n",
    "<s> special </s> <unk> <0x41> <|endoftext|> <no token>",
    "ÉCOLE École école İstanbul ſtraße KELVIN K ΟΔΥΣΣΕΥΣ",
    "▁marked▁▁spaces ▁ here",
    "日本語のテキスト 🙂🙂 𝔘𝔫𝔦 \U0010ffff ᚠᚢ",
    "nul\0inside \x1c\x1f\x7f\x85\xa0 　﻿� end",
    "it's we'll I'M 12,345.67 !!! ...",
    "1234 5678 --- ???",
    "a" * 3000,
    " " * 1000 + "x",
    "again and " * 400,
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def random_text(
    seed: int, n_words: int, syllables: str = "ta re mi ko su lan der vo é"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_documents_df(spark, list(enumerate(texts)))


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def collect_sorted(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row[0])


def count_rows(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


@contextmanager
def without_broadcasts(spark: SparkSession):
    """Temporarily disable broadcasts so every lookup uses the code path for large tables."""
    settings = (BROADCAST_BYTES_SETTING, "spark.sql.autoBroadcastJoinThreshold")
    for name in settings:
        spark.conf.set(name, "-1")
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)
