"""PII detection tests. All addresses, card numbers and phone numbers are synthetic."""

import math
import random
import re
from collections import Counter
from contextlib import nullcontext
from hashlib import sha256

import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.pii import bootstrap_instances, detect_pii
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    random_text,
    make_documents_df,
    without_broadcasts,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def luhn_checksum(value):
    return (
        sum(
            sum(divmod(d * (1 + pos % 2), 10))
            for pos, d in enumerate(digits(value)[::-1])
        )
        % 10
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda v: max(map(int, v.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 13 <= len(digits(v)) <= 19 and not luhn_checksum(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
}


def learned(pii_df):
    rows = pii_df.collect()
    return {(r.text[s.start : s.end], s.kind) for r in rows for s in r.pii if s.learned}


def test_query_spans_match_reference_regexes(spark, small_dir, tmp_path):
    rng = random.Random(2)
    parts = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "🙂",
        "\n",
        "0",
        "25",
        "256",
        "1.2.3",
    ]
    parts += ["4111 1111 1111 1111", "4222222222222", "+45 20 30", "x"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8 999.1.1.1.1 001.02.3.00000000000004",
    ]
    texts += ["".join(rng.choices(parts, k=25)) for _ in range(1500)]
    texts += [
        doc.text for doc in queries.read_input(spark, small_dir, "documents").collect()
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for text, row in zip(
        texts, collect_sorted(queries.personal_data(spark, str(tmp_path))), strict=True
    ):
        by_kind = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text or "")
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        ]
        spans = sum(by_kind, [])
        assert row[1:6] == (
            *map(len, by_kind),
            sha256(",".join(spans).encode()).hexdigest(),
        ), text
        assert [span for span in row.spans.split(",") if span in spans] == spans


def test_long_runs_avoid_stack_overflow_and_quadratic_time(spark):
    runs = [
        "7" * 300_000,
        "7 " * 150_000,
        "a" * 300_000,
        "1." * 150_000 + "x",
        "+1" * 150_000,
    ]
    texts = [f"{run}; jo@example.com" for run in runs]
    texts += ["jo@example" + ".x" * 150_000, "jo@example.com " * 30_000]
    rows = collect_sorted(detect_pii(documents(spark, texts)).drop("text"))
    assert [len(row.pii) for row in rows] == [1, 1, 1, 37_501, 1, 1, 30_000]


@pytest.mark.parametrize("broadcasts", [True, False])
def test_more_bootstrap_generations_find_more_identifiers(spark, broadcasts):
    local_numbers = [f"555-01{n:02}" for n in range(12)]
    texts = [f"Call me on +1 (202) 555-1{n:03} today" for n in range(200)]
    texts += [f"call me on {number} today. Fax: {number}" for number in local_numbers]
    texts += ["Fax: (202) 555-0199", "Order 2031-44-55 shipped", "call me on 5 today"]
    docs = documents(spark, texts)
    with nullcontext() if broadcasts else without_broadcasts(spark):
        first_gen, third_gen = (
            learned(detect_pii(docs, generations=n)) for n in (1, 3)
        )
    assert first_gen == {(number, "phone") for number in local_numbers}
    assert third_gen == first_gen | {("(202) 555-0199", "phone")}


def test_learns_new_kind_from_seeds_and_ignores_duplicates_and_ambiguous_contexts(
    spark,
):
    texts = [f"Patient no. PX-{n}0417" for n in range(1, 13)]
    texts += [f"write to kim{n}@example.org" for n in range(12)]
    texts += ["write to lee [at] example [dot] org", "write to 20310417"]
    texts += ["ring +45 20 30 40 50"] * 50 + ["ring 20304050"]
    texts += [
        f"see {value}" for n in range(20) for value in (f"10.0.0.{n}", f"2031-01-{n}")
    ]
    seeds = [(f"PX-{n}0417", "patient") for n in range(1, 12)] + [
        (None, "x"),
        ("20304050", None),
    ]
    seeds_df = spark.createDataFrame(seeds, "value string, kind string")
    assert learned(detect_pii(documents(spark, texts), seeds_df)) == {
        *((f"PX-{n}0417", "patient") for n in range(1, 13)),
        ("lee [at] example [dot] org", "email"),
    }


def test_rows_with_duplicate_ids_keep_their_own_spans(spark):
    long_text = f"{random_text(1, 50_000)} 10.0.0.1"
    rows = [
        (1, "a@b.dk a@b.dk"),
        (1, "a@b.dk a@b.dk"),
        (1, "none"),
        (None, long_text),
        (None, None),
    ]
    actual = detect_pii(make_documents_df(spark, rows)).collect()
    assert sorted([row.text[s.start : s.end] for s in row.pii] for row in actual) == [
        [],
        [],
        ["10.0.0.1"],
        *[["a@b.dk", "a@b.dk"]] * 2,
    ]


def test_seeds_generalize_to_unseen_names_pins_and_usernames(spark):
    names = [random_text(n, 2, "tam rek mio kor sul").title() for n in range(24)]
    pins = [str(1000 + 37 * n) for n in range(24)]
    users = [f"{c}quill" for c in "abcdefghijklmnop"]
    texts = [
        f"{random_text(1, 9)}. Dear {name}, thanks. New York is far." for name in names
    ]
    texts += [
        f"{random_text(int(pin), 5)} my PIN is {'.' * 99} {pin}. Born in 1987"
        for pin in pins
    ]
    texts += [
        f"{random_text(n, 5)} logged in as {user}" for n, user in enumerate(users)
    ]
    texts += ["ask van der (Berg) or Ivan der (Berg)", f"{pins[0]}0 x{users[0]}"]
    expected = {"person": ["van der (Berg)", *names], "pin": pins, "user": users}
    seeds = [
        (value, kind) for kind, values in expected.items() for value in values[:-3]
    ]
    seeds_df = spark.createDataFrame(
        [*seeds, ("", "x"), (".", "x")], "value string, kind string"
    )
    pii_df = detect_pii(documents(spark, texts), seeds_df)
    assert learned(pii_df) == {
        (value, kind) for kind in expected for value in expected[kind]
    }
    assert [len(row.pii) for row in collect_sorted(pii_df)] == [1] * (
        len(texts) - 1
    ) + [0]


def reference_bootstrap(graph, seeds, generations, min_confidence):
    known = {value: (1, kind) for value, kind in sorted(seeds)}
    for _ in range(generations):
        candidates = []
        for values in graph.values():
            support = Counter()
            for confidence, kind in (
                known[value] for value in values if value in known
            ):
                support[kind] += confidence
            s, kind = max(
                ((round(s, 6), kind) for kind, s in support.items()), default=(0, None)
            )
            n, z = len(values), 1.96
            wilson_lower = (
                s + z * z / 2 - z * math.sqrt(s * (n - s) / n + z * z / 4)
            ) / (n + z * z)
            if wilson_lower >= min_confidence:
                candidates += [
                    (value, (round(wilson_lower, 6), kind)) for value in values
                ]
        for value, candidate in candidates:
            known[value] = max(known.get(value, candidate), candidate)
    return known


def test_bootstrap_matches_reference(spark):
    rng, graph = random.Random(6), {}
    for pattern in range(150):
        graph[f"p{pattern}"] = {
            f"v{pattern * 2 + rng.randint(0, 30)}" for _ in range(25)
        }
    seeds = [
        (f"v{n}", "ab"[n // 150]) for n in rng.sample(range(300), 240) if n % 150 < 70
    ]
    edges = [(pattern, value) for pattern in graph for value in graph[pattern]]
    seeds_df = spark.createDataFrame(seeds, ["value", "kind"])
    actual = bootstrap_instances(
        spark.createDataFrame(edges, ["pattern", "value"]), seeds_df, 3, 0.2
    ).collect()
    expected = reference_bootstrap(graph, seeds, 3, 0.2)
    assert {row.value: (float(row.confidence), row.kind) for row in actual} == expected
    assert len(seeds) < len(reference_bootstrap(graph, seeds, 1, 0.2)) < len(expected)
