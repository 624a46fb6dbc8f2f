"""Secret scanner tests. All keys, tokens and passwords in this file are fake."""

import random
import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm import queries
from fleetgauge.llm.secret_scan import (
    RULES,
    SecretScanner,
    redact_secrets,
    scan_secrets,
)
from fleetgauge.llm.trigrams import MATCH_ALL, TrigramIndex, trigram_mask, trigram_query
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, random_text

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "B", "ab", "abc", "é", "[ab]", "[a-c]", "[^a]", ".", r"\b", r"\w"]
    ),
    lambda inner: (
        st.builds("{}{}{}".format, inner, inner, inner)
        | st.builds("({}|{})".format, inner, inner)
        | st.builds(
            "(?:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{0}"])
        )
        | st.builds("(?{}{})".format, st.sampled_from(["i:", "=", "!"]), inner)
    ),
    max_leaves=8,
)


def candidates(pattern, texts):
    query = trigram_query(pattern)
    index = TrigramIndex(
        [text.encode() for text in texts], trigram_mask(query.trigrams())
    )
    return index.candidates(query).tolist()


@settings(max_examples=400, deadline=None)
@given(pattern=PATTERNS, texts=st.lists(st.text("abcABé ", max_size=9), max_size=30))
def test_trigram_index_has_no_false_negatives(pattern, texts):
    matching_ids = {
        i for i, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    }
    assert matching_ids <= set(candidates(pattern, texts))


def test_postings_are_intersected_and_rules_without_trigrams_use_full_scan():
    texts = ["API_KEY", "apikey", "api key", "ap", "ikey", "a token", "tok ken", ""]
    assert candidates("(?i)(api_?key|token) *=", texts) == [0, 1, 5]
    assert [
        rule.kind for rule in RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert candidates("[0-9a-f]{24,}", texts) == list(range(len(texts)))


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        (
            "private_key",
            "-----BEGIN RSA PRIVATE KEY-----\nxxxx\n-----END RSA PRIVATE KEY-----",
        ),
        ("github", "ghp_" + "x" * 36),
        ("slack", "xoxb-" + "x" * 12),
        ("stripe", "sk_live_" + "x" * 24),
        ("google", "AIza" + "x" * 35),
        ("jwt", "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx"),
        ("bearer", "Authorization: Bearer xxxxxxxxxxxx"),
        ("url_password", "://kim:xxxx@"),
        ("url_password", "://:xxxx@"),
    ],
)
def test_detects_known_secret_formats(kind, secret):
    prefix = "é https" if kind == "url_password" else "é says "
    assert SecretScanner(RULES).scan([f"{prefix}{secret};"]) == [
        [(kind, 7, 7 + len(secret))]
    ]


@pytest.mark.parametrize("line_break", ["\n", "\r\n", r"\n"])
@pytest.mark.parametrize("is_whole", [True, False])
@pytest.mark.parametrize(
    ("name", "headers"),
    [
        ("PRIVATE KEY", []),
        (
            "RSA PRIVATE KEY",
            ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,XXXX", ""],
        ),
        ("PGP PRIVATE KEY BLOCK", ["Version: X 1.0", ""]),
    ],
)
def test_private_key_span_ends_at_last_key_line(name, headers, is_whole, line_break):
    lines = [f"-----BEGIN {name}-----", *headers, "xX+/" * 16, "xX+/" * 5 + "xx=="]
    key = line_break.join(lines + [f"-----END {name}-----"] * is_whole)
    text = f"{key}{line_break}Keep it safe. "
    spans = [("private_key", start, start + len(key)) for start in (0, len(text))]
    assert SecretScanner(RULES).scan([text * 2]) == [spans]


def test_query_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(4)
    parts = [
        "token",
        "PassWord",
        "passwd",
        "api_key",
        "APIKEY",
        "ſecret",
        "toKen",
        "=",
        ":",
    ]
    parts += [" ", '"', "'", "AKIA", "X" * 8, "0123456789ab", "🙂", "\n", "x"]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token:abcdefgh",
        f"{random_text(1, 100_000)} secret: {'x' * 6}",
    ]
    texts += ["".join(rng.choices(parts, k=30)) for _ in range(1500)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_sorted(queries.document_secrets(spark, str(tmp_path)))
    for text, row in zip(texts, rows, strict=True):
        spans_by_kind = [
            [
                (m.span(), kind)
                for m in re.finditer(pattern, text or "")
                if len(m[group]) >= min_length
            ]
            for kind, pattern, group, min_length in REFERENCE_RULES
        ]
        spans = sorted(sum(spans_by_kind, []), key=lambda finding: finding[0][0])
        serialized = ",".join(f"{kind}:{start}:{end}" for (start, end), kind in spans)
        assert row[1:] == (
            *map(len, spans_by_kind),
            sha256(serialized.encode()).hexdigest(),
            serialized,
        )


def test_redaction_merges_overlaps_and_preserves_clean_texts(spark):
    texts = [
        f"🙂 token = {'ab12' * 8}; and AKIA{'X' * 16}.",
        "a short token: abc",
        "",
        None,
    ]
    redacted_df = redact_secrets(documents(spark, texts))
    assert [row.text for row in collect_sorted(redacted_df)] == [
        "🙂 [REDACTED]; and [REDACTED].",
        *texts[1:],
    ]
    assert not any(row.secrets for row in scan_secrets(redacted_df).collect())
