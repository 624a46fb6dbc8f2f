import random
import re
from hashlib import sha256

import numpy as np
import pytest

from fleetgauge.llm.periodic_runs import (
    NGramIndex,
    PeriodicRunFinder,
    find_periodic_runs,
)
from fleetgauge.llm.queries import summarize_runs
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, random_text

pytestmark = pytest.mark.usefixtures("side_by_side")


def reference_runs(words, min_length=6, min_repeats=4):
    """Find periodic runs by brute force, reporting each with its smallest period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = {}
    for period in range(1, len(words) // min_repeats + 1):
        is_match = word_ids[period:] == word_ids[:-period]
        for start, stop in np.flatnonzero(
            np.diff(is_match, prepend=0, append=0)
        ).reshape(-1, 2):
            if stop + period - start >= max(min_length, min_repeats * period):
                runs.setdefault((int(start), int(stop + period - start)), period)
    return sorted(
        ((*run, period) for run, period in runs.items()), key=lambda run: run[::2]
    )


def reference_summary(words):
    runs = reference_runs(words)
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    collapsed = " ".join(word for pos, word in enumerate(words) if pos not in dropped)
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    return (
        len(runs),
        *longest_stats,
        *(sha256(text.encode()).hexdigest() for text in (runs_csv, collapsed)),
    )


def random_nested_repeats(rng, depth):
    if not depth:
        return rng.choices(range(3), k=rng.randint(0, 7))
    prefix, body, suffix = (
        random_nested_repeats(rng, rng.randrange(depth)) for _ in range(3)
    )
    return prefix + body * rng.randint(1, 6) + suffix


@pytest.mark.parametrize("rule", [(6, 4), (0, 2), (30, 3), (9, 2)], ids=str)
def test_seed_based_search_matches_brute_force(rule):
    rng = random.Random(1)
    for _ in range(400):
        words = random_nested_repeats(rng, depth=rng.randint(0, 4))
        actual = PeriodicRunFinder(*rule).runs(np.array(words, np.int64))
        assert sorted(actual) == sorted(reference_runs(words, *rule)), words


def test_handles_nested_overlapping_and_tied_runs(spark):
    texts = [
        "x " + "a a a a a a b " * 4 + "y",
        "a b " * 4 + "b " * 5,
        "a " * 5,
        "A a " * 3,
    ]
    nested, overlapping, short, mixed_case = collect_sorted(
        find_periodic_runs(documents(spark, texts))
    )
    assert nested.runs == [(1, 6, 1), (1, 28, 7), (8, 6, 1), (15, 6, 1), (22, 6, 1)]
    assert nested.collapsed == "x a b y"
    assert (overlapping.runs, overlapping.collapsed) == ([(0, 8, 2), (7, 6, 1)], "a b")
    assert short.runs == mixed_case.runs == []
    tied = summarize_runs(documents(spark, ["a b " * 4 + "c " * 8])).first()
    assert tied[1:6] == (2, 0, 8, 2, 4000)


def test_runs_do_not_cross_document_boundaries(spark):
    rows = find_periodic_runs(documents(spark, ["a a a"] * 20).coalesce(1)).collect()
    assert {(len(row.runs), row.collapsed) for row in rows} == {(0, "a a a")}


def test_summaries_match_brute_force(spark):
    rng = random.Random(3)
    separators = [" ", "  ", "\n", "\t", "\x0b\x0c\r"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a\x1cb\xa0c\x85 " * 6,
        f"{random_text(1, 700)} " * 4,
        f"{random_text(1, 700)} " * 3,
    ]
    for _ in range(200):
        patterns = [rng.choices("abé", k=rng.randint(1, 9)) for _ in range(3)]
        runs = [pattern * rng.randint(1, 7) for pattern in patterns]
        texts.append(
            "".join(word + rng.choice(separators) for run in runs for word in run)
        )
    for text, row in zip(
        texts, collect_sorted(summarize_runs(documents(spark, texts))), strict=True
    ):
        assert row[1:] == reference_summary(
            re.findall(r"[^\x20\x09-\x0D]+", text or "")
        ), text


def test_very_long_runs_yield_about_one_seed_per_word(spark):
    index = NGramIndex(np.zeros(100_000, np.int64))
    index.lengthen(5)
    assert sum(1 for _ in index.seeds(1)) == 100_000 - 5
    passage = " ".join(map(str, range(100_000)))
    rows = collect_sorted(
        find_periodic_runs(documents(spark, ["ha " * 1_000_000, f"{passage} " * 4]))
    )
    assert [(row.runs, row.collapsed) for row in rows] == [
        ([(0, 1_000_000, 1)], "ha"),
        ([(0, 400_000, 100_000)], passage),
    ]


def test_rejects_min_repeats_below_two(spark):
    with pytest.raises(ValueError, match="twice"):
        find_periodic_runs(documents(spark, ["a"]), min_repeats=1)
