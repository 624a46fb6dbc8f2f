"""Detect licenses by compiling their templates into word-level automata."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from fleetgauge.llm.license_templates import TEMPLATES, Template
from fleetgauge.llm.texts import sanitize_text
from fleetgauge.llm.token_automata import TokenAutomaton, split_words
from fleetgauge.llm.workers import with_batch_columns

# Number of literal template words a match needs to score 0.5.
HALF_SCORE_WORDS = 4

_SCHEMA = (
    "n_words long, "
    "licenses array<struct<label: string, form: string, start: long, end: long, score: double>>"
)


class LicenseMatcher:
    """Matches license templates, skipping any whose mandatory words are not all in the text."""

    def __init__(self, templates: Sequence[Template]):
        self.automata = [(t, TokenAutomaton(t.markup)) for t in templates]
        self.vocabulary = set().union(
            *(automaton.mandatory for _, automaton in self.automata)
        )

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        words = split_words(text)
        present_words = self.vocabulary.intersection(words)
        matches = [
            (
                template.label,
                template.form,
                start,
                end,
                literals / (literals + HALF_SCORE_WORDS),
            )
            for template, automaton in self.automata
            if automaton.mandatory <= present_words
            for start, end, literals in automaton.search(words)
        ]
        return len(words), sorted(matches, key=lambda match: match[2:4])

    def scan_batch(self, texts: pa.Array) -> list[list]:
        results = [self.scan(text) for text in texts.to_pylist()]
        return [
            [n_words for n_words, _ in results],
            [matches for _, matches in results],
        ]


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of matches (label, form, start, end, score).

    Positions are zero-based word offsets with an exclusive end. The score approaches 1 as more
    literal template words match, so a full license text scores higher than a mention. See
    :mod:`~fleetgauge.llm.token_automata` for the markup. Matches may overlap and are sorted by
    position, then by template order.

    Texts are never truncated; null or empty text has no words and no matches. Duplicate rows are
    preserved, and empty input returns an empty DataFrame. Other columns pass through unchanged,
    including nulls, but existing columns with the same names as the outputs are overwritten.
    """
    matcher = LicenseMatcher(templates)
    return with_batch_columns(
        docs, sanitize_text(text_col), matcher.scan_batch, _SCHEMA
    )
