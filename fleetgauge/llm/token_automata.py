"""Compile template markup into a word-level NFA and search text with it in a single pass.

Mandatory text must match word for word, ignoring ASCII case, punctuation and line breaks.
``<<beginOptional>>...<<endOptional>>`` marks an optional region. ``<<var;match="...">>`` marks a
replaceable region. Its pattern consists of alternatives separated by ``|``, each a
space-separated sequence of these items:

- literal words, with periods escaped as ``\\.``
- ``.+`` or ``.*``, matching an unbounded sequence of words
- a pattern for a single alphanumeric word, such as ``[0-9]{4}`` or ``licen[cs]e``
- a parenthesized group, optionally followed by ``?``

Any other pattern is rejected, because it depends on characters that tokenization discards.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, count

from fleetgauge.llm.texts import build_translation_table

_TAG = re.compile(r'<<(beginOptional|endOptional|var)((?:;\s*\w+="[^"]*")*)>>')
_MATCH = re.compile(r';\s*match="([^"]*)"')
_PLAIN_WORDS = re.compile(r"(?:[\w,;:'/-]|\\[.,/-])*")
_ONE_WORD = re.compile(
    r"(?:[a-zA-Z0-9|()?*+]|\\[dw]|\[(?:\w(?:-\w)?)+\]|\{\d+,?\d*\})+", re.ASCII
)
_GROUP = re.compile(r"\((.*)\)(\??)")
_ANY_WORD = re.compile(b".+")
_WORD_TRANSLATION_TABLE = build_translation_table(
    string.ascii_lowercase + string.digits
)


def split_words(text: str) -> list[bytes]:
    return text.encode().translate(_WORD_TRANSLATION_TABLE).split()


def _nesting_depths(pattern: str) -> list[int]:
    return list(accumulate((char == "(") - (char == ")") for char in pattern))


def _split_outside_groups(pattern: str, separator: str) -> list[str]:
    chars = zip(pattern, _nesting_depths(pattern), strict=True)
    return "".join(
        "\0" if c == separator and not depth else c for c, depth in chars
    ).split("\0")


class TokenAutomaton:
    """A nondeterministic finite automaton (NFA) for one template. State 0 is the start state."""

    def __init__(self, markup: str):
        self.mandatory: set[bytes] = set()
        self._on_word: dict[tuple[int, bytes], int] = {}
        self._on_pattern: dict[int, tuple[re.Pattern, int]] = {}
        self._skips: dict[int, list[int]] = defaultdict(list)
        self._new_states = count(1)

        state, optional_stack = 0, []
        parts = [*_TAG.split(markup), None, None]
        for literal_text, tag, attributes in zip(
            parts[::3], parts[1::3], parts[2::3], strict=True
        ):
            state = self._read(state, words := split_words(literal_text))
            if not optional_stack:
                self.mandatory.update(words)
            if tag == "var":
                pattern = match[1] if (match := _MATCH.search(attributes)) else ".+"
                state = self._replaceable(
                    state, pattern.replace("(?:", "(").replace(r"\s+", " ")
                )
            elif tag == "beginOptional":
                optional_stack.append(state)
                state = self._skip(state)
            elif tag == "endOptional" and optional_stack:
                state = self._skip(optional_stack.pop(), self._skip(state))
            elif tag or optional_stack:
                raise ValueError(f"unbalanced optional region in {markup[:60]!r}")
        if not self.mandatory:
            raise ValueError(f"no mandatory wording in {markup[:60]!r}")

        self._accepting = state
        self._reach = [
            self._reachable(source) for source in range(next(self._new_states))
        ]
        del self._new_states, self._skips
        self._first_words = {
            word for source, word in self._on_word if source in self._reach[0]
        }
        self._starts_anywhere = not self._reach[0].isdisjoint(self._on_pattern)

    def _skip(self, source: int, target: int | None = None) -> int:
        self._skips[source].append(target or next(self._new_states))
        return self._skips[source][-1]

    def _reachable(self, source: int) -> set[int]:
        return {source}.union(*map(self._reachable, self._skips[source]))

    def _read(self, source: int, words: Sequence[bytes]) -> int:
        for word in words:
            self._on_word[source, word] = next(self._new_states)
            source = self._on_word[source, word]
        return source

    def _replaceable(self, source: int, pattern: str) -> int:
        end = next(self._new_states)
        for alternative in _split_outside_groups(pattern, "|"):
            state = source
            for item in _split_outside_groups(alternative, " "):
                state = self._item(self._skip(state), item)
            self._skip(state, end)
        return end

    def _item(self, source: int, item: str) -> int:
        if _PLAIN_WORDS.fullmatch(item):
            return self._read(source, split_words(item))
        if (group := _GROUP.fullmatch(item)) and min(
            _nesting_depths(group[1]), default=0
        ) >= 0:
            end = self._replaceable(source, group[1])
            return self._skip(source, end) if group[2] else end
        entry = self._skip(source)
        target = next(self._new_states)
        if item in (".+", ".*"):
            self._on_pattern[entry] = _ANY_WORD, target
            self._skip(target, entry)
        elif _ONE_WORD.fullmatch(item):
            self._on_pattern[entry] = re.compile(item.encode(), re.IGNORECASE), target
        else:
            raise ValueError(f"the pattern {item!r} cannot be matched word by word")
        end = self._skip(target)
        return self._skip(source, end) if re.fullmatch(item, "") else end

    def _ends(self, words: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, end, literal word count)`` for the best match ending at each position.

        All start positions are simulated together. When several paths reach the same state, only
        the one with the most literal words is kept, with ties going to the latest start, so the
        running time is linear in the text length.
        """
        active: dict[int, tuple[int, int]] = {}
        for pos, word in enumerate(words):
            if self._starts_anywhere or word in self._first_words:
                active |= {
                    s: max(active.get(s, (0, pos)), (0, pos)) for s in self._reach[0]
                }
            if not active:
                continue
            transitions = []
            for state, (n_literals, start) in active.items():
                if target := self._on_word.get((state, word)):
                    transitions.append(((n_literals + 1, start), target))
                if (transition := self._on_pattern.get(state)) and transition[
                    0
                ].fullmatch(word):
                    transitions.append(((n_literals, start), transition[1]))
            active = {
                s: score
                for score, target in sorted(transitions)
                for s in self._reach[target]
            }
            if accepted := active.get(self._accepting):
                yield accepted[1], pos + 1, accepted[0]

    def search(self, words: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, end, literal word count)`` for each match not contained in another.

        Among matches with the same start, the shortest one with the most literal words is used.
        """
        best_by_start, max_end = {}, 0
        for start, end, n_literals in self._ends(words):
            if n_literals > best_by_start.get(start, (0, 0))[1]:
                best_by_start[start] = end, n_literals
        for start, (end, n_literals) in sorted(best_by_start.items()):
            if end > max_end:
                max_end = end
                yield start, end, n_literals
