"""Compile templates with optional and replaceable regions into a single word-level NFA.

Templates use the SPDX license list markup::

    <<beginOptional>> optional text <<endOptional>>
    <<var;name="holder";original="the authors";match=".+">>
    <<var;name="verb";original="Licensed";match="licensed|released">>

Optional regions may nest. A ``match`` of literal phrases separated by ``|`` accepts only those
phrases. Any other pattern is a wildcard for a bounded number of words, including zero words if the
pattern matches the empty string.

The Glushkov construction (1961) gives each template word one state and needs no epsilon
transitions, so all candidate matches in a batch advance together, one word at a time.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from mobility.llm.batches import run_start_mask, lookup_vocabulary_indices, ranges

MAX_REPLACED_WORDS = 25

_WORD_PATTERN = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_TAG_PATTERN = re.compile(r"<<(beginOptional|endOptional|var)\b(.*?)>>(?!>)", re.DOTALL)
_ANY_WORD = -1


def tokenize(text: str) -> list[str]:
    """Lowercase A-Z and split into runs of ASCII letters, digits and non-ASCII characters."""
    return [word.decode() for word in _WORD_PATTERN.findall(text.encode().lower())]


@dataclass(frozen=True)
class _Fragment:
    """An NFA fragment: its first and last state sets, and whether it matches empty input."""

    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()
    optional: bool = True


class Automaton:
    """An NFA that finds word spans matching any of the ``templates``."""

    def __init__(
        self, templates: Sequence[str], max_replaced: int = MAX_REPLACED_WORDS
    ):
        compiler = _Compiler(max_replaced)
        fragments, template_ids = [], []
        for template_id, template in enumerate(templates):
            fragments.append(compiler.template(template))
            template_ids += [template_id] * (len(compiler.words) - len(template_ids))
        self.template_of = np.array(template_ids, np.int64)
        self.accepts = np.isin(
            np.arange(len(template_ids)), [s for f in fragments for s in f.last]
        )

        self.vocabulary = sorted(set(compiler.words) - {None})
        word_ids = {word: word_id for word_id, word in enumerate(self.vocabulary)}
        self.expects = np.array(
            [word_ids.get(word, _ANY_WORD) for word in compiler.words], np.int64
        )
        # Matches start at the first literal word. Leading wildcards only need enough words before it.
        start_states = [[] for _ in range(len(word_ids) + 1)]
        self.lead = np.zeros(len(template_ids), np.int64)
        for state, prefix_length in compiler.first_wording(fragments).items():
            start_states[self.expects[state]].append(state)
            self.lead[state] = prefix_length
        self.openers = _StateLists(start_states)
        self.followers = _StateLists(compiler.followers)

    def matches(self, words: pa.Array, rows: np.ndarray) -> np.ndarray:
        """Return (template, first word, last word) indices for each match, sorted by first word.

        ``rows`` maps each word to its text. Among a template's matches with the same first word,
        only the longest is kept, and likewise among those with the same last word.
        """
        word_ids = lookup_vocabulary_indices(words, self.vocabulary)
        has_next_word = np.append(rows[1:] == rows[:-1], False)
        in_vocab_positions = np.flatnonzero(word_ids < len(self.vocabulary))
        state, source_index = self.openers.of(word_ids[in_vocab_positions])
        start = in_vocab_positions[source_index]
        prefix_start = start - self.lead[state]
        in_bounds = (prefix_start >= 0) & (
            rows.take(prefix_start, mode="clip") == rows[start]
        )
        state = state[in_bounds]
        start = start[in_bounds]
        offset = 0
        spans = [np.empty((0, 3), np.int64)]
        while len(state):
            is_final = self.accepts[state]
            completed = (
                self.template_of[state[is_final]],
                start[is_final],
                start[is_final] + offset,
            )
            spans.append(np.column_stack(completed))
            can_advance = has_next_word[start + offset]
            state, source_index = self.followers.of(state[can_advance])
            start = start[can_advance][source_index]
            offset = offset + 1
            expected = self.expects[state]
            is_match = (expected == word_ids[start + offset]) | (expected == _ANY_WORD)
            candidates = np.unique(
                start[is_match] * len(self.expects) + state[is_match]
            )
            start, state = np.divmod(candidates, len(self.expects))
        return _longest_matches(np.concatenate(spans))


def _longest_matches(spans: np.ndarray) -> np.ndarray:
    for endpoint in (1, 2):
        spans = spans[
            np.lexsort((spans[:, 1] - spans[:, 2], spans[:, endpoint], spans[:, 0]))
        ]
        spans = spans[run_start_mask(spans[:, 0]) | run_start_mask(spans[:, endpoint])]
    return spans[np.lexsort((spans[:, 0], spans[:, 1]))]


class _StateLists:
    """A ragged array of state lists that supports vectorized lookup."""

    def __init__(self, lists: Sequence[Sequence[int]]):
        self.lengths = np.array([len(states) for states in lists], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.states = np.array(
            [state for states in lists for state in states], np.int64
        )

    def of(self, list_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated lists and, for each state, its list's index in ``list_ids``."""
        lengths = self.lengths[list_ids]
        source_indices = np.repeat(np.arange(len(list_ids)), lengths)
        return self.states[ranges(self.starts[list_ids], lengths)], source_indices


class _Compiler:
    """Builds NFA states. ``words`` holds the word each state matches, or None for a wildcard."""

    def __init__(self, max_replaced: int):
        self.max_replaced = max_replaced
        self.words: list[str | None] = []
        self.followers: list[set[int]] = []

    def template(self, markup: str) -> _Fragment:
        literal, *tag_parts = _TAG_PATTERN.split(markup)
        stack = [self._chain(tokenize(literal))]
        for tag, attributes, literal in zip(
            tag_parts[::3], tag_parts[1::3], tag_parts[2::3]
        ):
            if tag == "beginOptional":
                stack.append(_Fragment())
                fragment = _Fragment()
            elif tag == "var":
                fragment = self._replaceable(attributes)
            elif len(stack) > 1:
                inner = stack.pop()
                fragment = _Fragment(inner.first, inner.last)
            else:
                raise ValueError("an optional region ends that never began")
            prefix = self._joined(stack.pop(), fragment)
            stack.append(self._joined(prefix, self._chain(tokenize(literal))))
        if len(stack) > 1:
            raise ValueError("an optional region never ends")
        if stack[0].optional or not self.first_wording(stack):
            raise ValueError("a template needs mandatory wording")
        return stack[0]

    def first_wording(self, fragments: Sequence[_Fragment]) -> dict[int, int]:
        """Map each possible first literal state to the minimum number of wildcards before it."""
        depths, frontier = {}, {
            state for fragment in fragments for state in fragment.first
        }
        while frontier:
            depths |= dict.fromkeys(frontier, max(depths.values(), default=-1) + 1)
            wildcards = [state for state in frontier if self.words[state] is None]
            frontier = (
                set().union(*(self.followers[state] for state in wildcards))
                - depths.keys()
            )
        return {
            state: depth
            for state, depth in depths.items()
            if self.words[state] is not None
        }

    def _replaceable(self, attributes: str) -> _Fragment:
        match_attr = re.search(r'match="(.*)"', attributes, re.DOTALL)
        pattern = match_attr[1] if match_attr else ".+"
        if re.fullmatch(r"[\w\s|,-]*", pattern):
            branches = [self._chain(tokenize(phrase)) for phrase in pattern.split("|")]
            return _Fragment(
                frozenset().union(*(branch.first for branch in branches)),
                frozenset().union(*(branch.last for branch in branches)),
                any(branch.optional for branch in branches),
            )
        states = range(len(self.words), len(self.words) + self.max_replaced)
        chain = self._chain([None] * self.max_replaced)
        return _Fragment(
            chain.first, frozenset(states), bool(re.fullmatch(pattern, ""))
        )

    def _chain(self, words: Sequence[str | None]) -> _Fragment:
        fragment = _Fragment()
        for word in words:
            state = frozenset([len(self.words)])
            self.words.append(word)
            self.followers.append(set())
            fragment = self._joined(fragment, _Fragment(state, state, optional=False))
        return fragment

    def _joined(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for state in left.last:
            self.followers[state] |= right.first
        return _Fragment(
            left.first | right.first if left.optional else left.first,
            left.last | right.last if right.optional else right.last,
            left.optional and right.optional,
        )
