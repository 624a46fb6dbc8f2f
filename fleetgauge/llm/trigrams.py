"""Prefilter regular expression searches with a trigram index (Cox, 2012).

A trigram is three bytes of UTF-8 with A-Z lowercased, so one index supports both case-sensitive
and case-insensitive ASCII patterns.

Patterns are parsed with the private ``re._parser`` module, available in Python 3.12 and 3.13.
Run this module's property test before using a later version.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser

import numpy as np

# Maximum number of exact strings to enumerate for one part of a pattern.
_MAX_STRINGS = 32


@dataclass(frozen=True)
class Query:
    """An AND (if ``needs_all``) or OR query over ``parts``, which are trigrams or subqueries."""

    needs_all: bool
    parts: frozenset["Query | bytes"]

    def trigrams(self) -> set[bytes]:
        return set().union(
            *(p.trigrams() if isinstance(p, Query) else {p} for p in self.parts)
        )


MATCH_ALL = Query(True, frozenset())
# Either the exact set of strings that a pattern can match, or a query that every match satisfies.
_Summary = set[bytes] | Query


def _all_of(parts: Iterable[Query | bytes]) -> Query:
    return Query(True, frozenset(parts) - {MATCH_ALL})


def _any_of(parts: Iterable[Query]) -> Query:
    parts = frozenset(parts)
    return MATCH_ALL if MATCH_ALL in parts else Query(False, parts)


def _summary_to_query(summary: _Summary) -> Query:
    if isinstance(summary, Query):
        return summary
    return _any_of(_all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in summary)


def _merge_alternatives(alternatives: Sequence[_Summary]) -> _Summary:
    if all(isinstance(alternative, set) for alternative in alternatives):
        if len(strings := set().union(*alternatives)) <= _MAX_STRINGS:
            return strings
    return _any_of(map(_summary_to_query, alternatives))


def _summarize_node(opcode, argument) -> _Summary:
    match opcode.name, argument:
        case "LITERAL", code:
            return {chr(code).encode(errors="surrogatepass").lower()}
        case "RANGE", (low, high) if high - low < _MAX_STRINGS:
            return _merge_alternatives(
                [_summarize_node(_parser.LITERAL, c) for c in range(low, high + 1)]
            )
        case "IN", members:
            return _merge_alternatives([_summarize_node(*member) for member in members])
        case "BRANCH", (_, branches):
            return _merge_alternatives(
                [_summarize_sequence(branch) for branch in branches]
            )
        case "SUBPATTERN", (_, flags, _, inner) if not flags & re.UNICODE:
            return _summarize_sequence(inner)
        case "ATOMIC_GROUP", inner:
            return _summarize_sequence(inner)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (0, 1, inner):
            return _merge_alternatives([{b""}, _summarize_sequence(inner)])
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_repeats,
            _,
            inner,
        ) if min_repeats:
            return _summary_to_query(_summarize_sequence(inner))
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {b""}
    return MATCH_ALL


def _summarize_sequence(nodes: Iterable[tuple]) -> _Summary:
    """Expand a sequence into exact strings, up to ``_MAX_STRINGS`` at a time.

    If the whole sequence cannot be expanded, return the AND of the trigram queries for its parts.
    """
    required, exact = [], {b""}
    for summary in (_summarize_node(*node) for node in nodes):
        if isinstance(summary, Query):
            required, exact = [*required, exact, summary], {b""}
        elif len(exact) * len(summary) > _MAX_STRINGS:
            required, exact = [*required, exact], summary
        else:
            exact = {prefix + suffix for prefix in exact for suffix in summary}
    return _all_of(map(_summary_to_query, [*required, exact])) if required else exact


def trigram_query(pattern: str) -> Query:
    """Build a query that all matching texts satisfy; :data:`MATCH_ALL` if no trigram is needed."""
    return _summary_to_query(_summarize_sequence(_parser.parse(pattern, re.ASCII)))


def trigram_mask(trigrams: Iterable[bytes]) -> np.ndarray:
    """Return a boolean mask over all possible trigrams that is true for the given ones."""
    mask = np.zeros(1 << 24, bool)
    mask[[int.from_bytes(trigram) for trigram in trigrams]] = True
    return mask


class TrigramIndex:
    """Inverted index from each trigram in ``mask`` to the sorted indices of texts containing it."""

    def __init__(self, texts: Sequence[bytes], mask: np.ndarray):
        self.size = len(texts)
        end_offsets = np.cumsum([len(text) for text in texts], dtype=np.int64)
        data = np.frombuffer(b"".join(texts).lower(), np.uint8).astype(np.int32)
        codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        positions = np.flatnonzero(mask[codes])
        text_ids = np.searchsorted(end_offsets, positions, side="right")
        entries = codes[positions].astype(np.int64) << 32 | text_ids
        self.entries = np.unique(entries[positions + 3 <= end_offsets[text_ids]])

    def postings(self, trigram: bytes) -> np.ndarray:
        base_key = int.from_bytes(trigram) << 32
        low, high = np.searchsorted(self.entries, [base_key, base_key + self.size])
        return self.entries[low:high] - base_key

    def candidates(self, query: Query | bytes) -> np.ndarray:
        """Return the indices of the texts that satisfy the query."""
        if isinstance(query, bytes):
            return self.postings(query)
        if query == MATCH_ALL:
            return np.arange(self.size)
        combine = np.intersect1d if query.needs_all else np.union1d
        return reduce(combine, sorted(map(self.candidates, query.parts), key=len))
