import random
import re

import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.license_templates import TEMPLATES
from fleetgauge.llm.licenses import LicenseMatcher
from fleetgauge.llm.token_automata import TokenAutomaton, split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    plain_words,
    random_text,
)

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# The company is fictitious.
BSD = """Copyright (c) 2031, Example Widgets Ltd. All rights reserved.
 * Redistribution and use in source and binary forms, with or without modification, are permitted
 * provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of
 *    conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice, this list of
 *    conditions and the following disclaimer in the documentation and/or other materials provided
 *    with the distribution.
 {third}
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
 * IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
 * FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
 * CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
 * DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
 * DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
 * WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
 * WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
 software and associated documentation files (the "Software"), to deal in the Software without
 restriction, including without limitation the rights to use, copy, modify, merge, publish,
 distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
 Software is furnished to do so, subject to the following conditions:
 The above copyright notice and this permission notice shall be included in all copies or
 substantial portions of the Software. {}
 THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
 NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
 NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
 DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
 OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
THIRD_CLAUSE = """3. Neither the name of Example Widgets nor the names of its contributors may be
 used to endorse or promote products derived from this software without specific prior written
 permission."""
MATCHER = LicenseMatcher(TEMPLATES)
# Maps each region pattern to an equivalent regex over space-terminated words.
REGIONS = {
    ".+": r"(\w+ )+",
    ".*": r"(\w+ )*",
    "a|b c|": "(a |b c |)",
    "[0-9]{2}": r"\d\d ",
    "(a|b) (c .+)?": r"[ab] (c (\w+ )+)?",
}


def search(markup, text):
    return list(TokenAutomaton(markup).search(split_words(text)))


def test_nested_optional_regions_match_fully_or_not_at_all():
    markup = "a <<beginOptional>>b <<beginOptional>>c d<<endOptional>><<endOptional>> e"
    assert search(markup, "A, e! a b e; a b c d e") == [
        (0, 2, 2),
        (2, 5, 3),
        (5, 10, 5),
    ]
    assert search(markup, "a c d e a b c e a b") == []


def test_replaceable_regions_match_their_pattern():
    alternation = 'a <<var;name="n";match="b c|b d|">> e'
    assert search(alternation, "a b d e a e a b e") == [(0, 4, 4), (4, 6, 2)]
    wildcard = 'a <<var;name="n";original="<year>";match=".+">> e'
    assert search(wildcard, "a x y e") == [(0, 4, 2)]
    assert search(wildcard, "a e") == []
    assert search('a <<var;name="n";match=".*">> e', "a e") == [(0, 2, 2)]
    modal = 'you <<var;match="(?:may|can)">> copy'
    year = 'in <<var;match="[0-9]{4}">> by'
    assert search(modal, "you must never ever copy, you CAN copy") == [(5, 8, 3)]
    assert search(year, "in no year by, in 203 by, in 2031 by") == [(7, 10, 2)]


def test_unbounded_region_matches_in_linear_time():
    wildcard = 'a <<var;match=".+">> e'
    assert search(wildcard, "a " * 100_000) == []
    assert search(wildcard, f"a {'x ' * 100_000} e") == [(0, 100_002, 2)]


def random_template(rng, depth=2):
    """Generate random template markup and an equivalent regex."""
    parts = []
    for kind in rng.choices(["word", "region", "optional"][: 2 + bool(depth)], k=2):
        if kind == "word":
            parts.append((f"{(word := rng.choice('abc'))} ", f"{word} "))
        elif kind == "region":
            pattern = rng.choice(list(REGIONS))
            parts.append((f'<<var;match="{pattern}">>', REGIONS[pattern]))
        else:
            markup, regex = random_template(rng, depth - 1)
            parts.append((f"<<beginOptional>>{markup}<<endOptional>>", f"({regex})?"))
    parts.insert(rng.randint(0, 2), ("b ", "b "))
    return map("".join, zip(*parts, strict=True))


def test_random_templates_match_brute_force_regex_search():
    rng, n_matched = random.Random(1), 0
    for _ in range(1500):
        markup, regex = random_template(rng)
        words = rng.choices(["a", "b", "b", "c", "12", "123"], k=rng.randint(0, 10))
        spans = {
            (start, end)
            for end in range(len(words) + 1)
            for start in range(end)
            if re.fullmatch(regex, " ".join([*words[start:end], ""]))
        }
        automaton, encoded = TokenAutomaton(markup), [word.encode() for word in words]
        best_spans = {match[:2] for match in automaton._ends(encoded)}
        assert best_spans <= spans and {end for _, end in best_spans} == {
            end for _, end in spans
        }
        actual = {match[:2] for match in automaton.search(encoded)}
        assert actual <= best_spans and bool(actual) == bool(spans)
        n_matched += bool(spans)
    assert n_matched > 300


def test_returns_overlapping_matches_but_not_nested_matches():
    assert search("a a", "a a a") == [(0, 2, 2), (1, 3, 2)]
    assert search("<<beginOptional>>a<<endOptional>> b", "a b") == [(0, 2, 2)]


@pytest.mark.parametrize(
    "markup",
    [
        "a <<beginOptional>>b",
        "a<<endOptional>>",
        "<<beginOptional>>a<<endOptional>>",
        *(
            f'a <<var;match="{m}">>'
            for m in (".{0,20}", "[a-z ]+", r"\(c\)", "[^0-9]", "(a b)+")
        ),
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TokenAutomaton(markup)


def test_full_license_text_scores_higher_than_notice_or_phrase():
    scores = {
        form: score for _, form, _, _, score in MATCHER.scan(f"{BSD} CC BY-NC {MIT}")[1]
    }
    assert scores["phrase"] <= scores["notice"] < 0.9 < scores["text"] < 1


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        (BSD.format(third=""), {"bsd-2", "all-rights-reserved"}),
        (BSD.format(third=THIRD_CLAUSE), {"bsd-3", "all-rights-reserved"}),
        (
            BSD.format(third="").replace("permitted", "not permitted"),
            {"all-rights-reserved"},
        ),
        (
            BSD.format(third=THIRD_CLAUSE).replace(
                "Example Widgets", random_text(1, 200)
            ),
            {"bsd-3", "all-rights-reserved"},
        ),
        (MIT.format(""), {"mit"}),
        (
            MIT.format("The Software shall not be used for any commercial purpose."),
            set(),
        ),
        (MIT.partition("{}")[0], set()),
        (
            "This is free and unencumbered software released into the public domain.",
            set(),
        ),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            {"gpl-3"},
        ),
        (
            "Distributed under the terms of the GNU Lesser General Public Licence v2.1",
            {"lgpl-2.1"},
        ),
        ("Licensed under CC BY-NC 4.0.", {"cc-by-nc"}),
        (
            "Available under a Creative Commons Attribution-ShareAlike 3.0 licence",
            {"cc-by-sa"},
        ),
        ("She studied at MIT and has a driving license.", set()),
    ],
)
def test_detects_license_labels(text, labels):
    assert {label for label, *_ in MATCHER.scan(text)[1]} == labels


def test_query_finds_all_phrase_occurrences(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "UNDER\nTHE_MIT-LICENSE cc by nc, CC-BY-NC; Apache License, Version 2.0",
        "under the mit licenses, écc by nc, apache license version 20",
        f"{random_text(1, 100_000)} released under the MIT License",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_sorted(queries.document_licenses(spark, str(tmp_path)))
    for words, row in zip(map(plain_words, texts), rows, strict=True):
        matches = [
            (pos, label)
            for phrase, label in PHRASES.items()
            for pos in range(len(words))
            if words[pos : pos + len(phrase.split())] == phrase.split()
        ]
        starts = [pos for pos, _ in matches]
        labels = ",".join(sorted({name for _, name in matches}))
        first = min(starts, default=None)
        last = max(starts, default=None)
        assert row[1:-1] == (len(words), len(matches), first, last, labels, labels)
        assert 0.4 < row.score < 0.6 if matches else row.score == 0
