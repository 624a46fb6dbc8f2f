"""Detect credentials with regular expressions, using a trigram index to prefilter texts.

The index is partitioned by document: each batch of texts builds its own posting lists, so there is
no shuffle and common trigrams cause no skew.
"""

import re
import uuid
from collections.abc import Sequence
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.texts import sanitize_text
from fleetgauge.llm.trigrams import TrigramIndex, trigram_mask, trigram_query
from fleetgauge.llm.workers import with_batch_columns


class Rule(NamedTuple):
    """An ASCII regex. Matches whose ``group`` is shorter than ``min_length`` are dropped, not retried."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
_KEY_MARK = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
# A key body may contain headers, escapes and quotes, so only another PEM marker ends the search.
_COMPLETE_KEY_BODY = rf"(?:[^-]++|-(?!----))*+-----END {_KEY_MARK}"
# A truncated key extends to the end of its headers and Base64 lines.
_KEY_LINE = r"[A-Za-z0-9+/=]{16,}+|(?:Proc-Type|DEK-Info|Version|Comment): [^\r\n\\]*+"
_TRUNCATED_KEY_BODY = rf"(?:(?:\s|\\[nr])*+(?:{_KEY_LINE}))*+"

# Publicly documented key and token formats.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        rf"-----BEGIN {_KEY_MARK}(?:{_COMPLETE_KEY_BODY}|{_TRUNCATED_KEY_BODY})",
    ),
    Rule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{60,})"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"(?i)\bauthorization: *(?:bearer|basic) +[\w.~+/=-]{12,}"),
    Rule("url_password", r"(?<=[a-z0-9])://[^\s:/@]*+:[^\s/@]++@"),
)

_Span = tuple[str, int, int]


class SecretScanner:
    def __init__(self, rules: Sequence[Rule]):
        self.rules = [
            (r, re.compile(r.pattern, re.ASCII), trigram_query(r.pattern))
            for r in rules
        ]

    def scan(self, texts: Sequence[str]) -> list[list[_Span]]:
        """Return each text's secrets as (kind, start, end), sorted by start and then rule order."""
        index = TrigramIndex([text.encode() for text in texts], self._mask)
        spans_by_text = [[] for _ in texts]
        for rule, pattern, query in self.rules:
            for row in index.candidates(query).tolist():
                spans_by_text[row] += [
                    (rule.kind, *match.span())
                    for match in pattern.finditer(texts[row])
                    if len(match[rule.group] or "") >= rule.min_length
                ]
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_text]

    def scan_batch(self, texts: pa.Array) -> list[list]:
        return [self.scan(texts.to_pylist())]

    def redact_batch(self, placeholder: str, batch: pa.Array) -> list[list]:
        """Return the redacted texts, with null for texts that contain no secrets."""
        texts = batch.to_pylist()
        scanned = zip(texts, self.scan(texts), strict=True)
        return [
            [
                _redact(text, spans, placeholder) if spans else None
                for text, spans in scanned
            ]
        ]

    @cached_property
    def _mask(self) -> np.ndarray:
        return trigram_mask(
            set().union(*(query.trigrams() for _, _, query in self.rules))
        )


def _redact(text: str, spans: Sequence[_Span], placeholder: str) -> str:
    segments, redacted_end = [], 0
    for _, start, end in spans:
        if start >= redacted_end:
            segments.append(text[redacted_end:start])
        redacted_end = max(redacted_end, end)
    return placeholder.join([*segments, text[redacted_end:]])


def scan_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with each match's kind, start and exclusive end, in code points.

    Matches of one rule are leftmost and non-overlapping, but matches of different rules may
    overlap; those with the same start follow rule order. A rule with no required trigram scans
    every text. Texts are scanned in full regardless of length; null or empty texts have no secrets.
    Duplicate rows are preserved and empty input gives empty output. Other columns pass through,
    including nulls, but an existing ``secrets`` column is replaced.
    """
    schema = "secrets array<struct<kind: string, start: long, end: long>>"
    return with_batch_columns(
        docs, sanitize_text(text_col), SecretScanner(rules).scan_batch, schema
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    text_col: str = "text",
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with ``placeholder``.

    Texts may be of any length; null and empty texts are unchanged. Duplicate rows are preserved and
    empty input gives empty output. Other columns pass through, regardless of their names.
    """
    redacted_col = f"redacted_{uuid.uuid4().hex}"
    redact_fn = partial(SecretScanner(rules).redact_batch, placeholder)
    scanned = with_batch_columns(
        docs, sanitize_text(text_col), redact_fn, f"{redacted_col} string"
    )
    return scanned.withColumn(text_col, F.coalesce(redacted_col, text_col)).drop(
        redacted_col
    )
