"""Fuzzy matching of the words in a text against a lexicon.

The Levenshtein automaton is intersected with the lexicon's trie: a state is the set of trie nodes
reachable from the characters consumed so far, each with its minimum edit distance (Schulz and
Mihov, 2002). States are built lazily, and matching is vectorized: all words in a text advance
through the automaton together, one character at a time.
"""

from __future__ import annotations

import struct
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import filterfalse, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# A word is a run of letters, marks and numbers, both in Spark regexes and in this module.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
WORD_CATEGORIES = "LMN"

# A term or stem is allowed one additional edit for each length threshold it reaches.
EDIT_LENGTH_THRESHOLDS = (5, 9)

# Most words within one edit of a term below the first threshold are ordinary words, so the only
# edit allowed for such a term is one of these leetspeak substitutions.
LEET_SUBSTITUTIONS = dict(
    a="4", b="8", e="3", g="69", i="1l", l="1i", o="0", s="5", t="7", u="v", z="2"
)

# A term ending in this wildcard is a stem, and matches any word with that prefix.
SUFFIX_WILDCARD = "*"

# The automaton is reset once it exceeds this many cached transitions (about 100 MB).
MOST_TRANSITIONS = 500_000

NUM_CODE_POINTS = sys.maxunicode + 1
DEAD, START = 0, 1

# A state is serialized as packed (node id, edit count) entries, sorted by node id.
STATE_ENTRY = struct.Struct("<IB")


class Match(NamedTuple):
    start: int
    end: int
    term: str
    edits: int


@dataclass
class _TrieNode:
    """A trie node. ``slack`` is the maximum edit count allowed by any term in its subtree.

    A stem's last node links through ``ending`` to a wildcard node that loops on any character.
    ``disguised`` marks the end of a leetspeak variant, which counts as one edit from its term.
    """

    children: dict[int, int] = field(default_factory=dict)
    term: str | None = None
    slack: int = 0
    ending: int | None = None
    disguised: bool = False


def allowed_edits(term: str) -> int:
    """Return the maximum number of insertions, deletions and substitutions allowed for a term."""
    return sum(
        len(term.removesuffix(SUFFIX_WILDCARD)) >= length
        for length in EDIT_LENGTH_THRESHOLDS
    )


def _leet_variants(term: str) -> Iterator[str]:
    """Yield every variant of a term with exactly one leetspeak substitution."""
    for i, letter in enumerate(term):
        for substitute in LEET_SUBSTITUTIONS.get(letter.lower(), ""):
            yield term[:i] + substitute + term[i + 1 :]


@lru_cache(maxsize=None)
def _fold_case(code: int) -> int:
    """Return the case-folded code point of a word character, or 0 for any other character."""
    character = chr(code)
    if unicodedata.category(character)[0] not in WORD_CATEGORIES:
        return 0
    folded = character.casefold()
    return ord(folded if len(folded) == 1 else character.lower()[0])


class LexiconMatcher:
    """Case-insensitive, whole-word fuzzy matcher that allows edits at any position."""

    def __init__(self, terms: Iterable[str]) -> None:
        self._nodes = [_TrieNode()]
        self._ranks = {term: rank for rank, term in enumerate(dict.fromkeys(terms))}
        self._folded = np.full(NUM_CODE_POINTS, -1, np.int32)
        for term in self._ranks:
            self._add(term, term)
        for term in filterfalse(allowed_edits, self._ranks):
            for variant in _leet_variants(term):
                self._add(variant, term)
        self._reset()

    def find(self, text: str) -> Iterator[Match]:
        """Yield matching words in order, each with its closest term. Ties go to the first listed.

        A fuzzy match on a stem is used only if the word matches nothing else.
        """
        if len(self._transitions) > MOST_TRANSITIONS:
            self._reset()
        code_points = self._letters(text)
        boundaries = np.flatnonzero(np.diff(code_points > 0, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]

        final_states = np.zeros(len(starts), np.int64)
        word_ids = np.arange(len(starts))
        positions = starts
        states = np.full(len(starts), START)
        while len(word_ids):
            transition_keys = pa.array(
                states * NUM_CODE_POINTS + code_points[positions]
            ).dictionary_encode()
            next_states = np.array(
                self._follow(transition_keys.dictionary.to_numpy().tolist())
            )
            states = next_states[transition_keys.indices.to_numpy()]
            positions = positions + 1
            finished = code_points[positions] == 0
            final_states[word_ids[finished]] = states[finished]
            active = np.flatnonzero(~finished & (states != DEAD))
            word_ids = word_ids[active]
            positions = positions[active]
            states = states[active]

        for word_id in np.flatnonzero(np.isin(final_states, list(self._accepted))):
            yield Match(
                int(starts[word_id]),
                int(ends[word_id]),
                *self._accepted[final_states[word_id]],
            )

    def _add(self, spelling: str, term: str) -> None:
        """Insert a spelling of a term into the trie, unless an earlier term has that spelling."""
        node = self._nodes[0]
        max_edits = allowed_edits(term)
        is_variant = spelling != term
        node.slack = max(node.slack, max_edits)
        for character in spelling.removesuffix(SUFFIX_WILDCARD):
            child_id = node.children.setdefault(
                _fold_case(ord(character)), len(self._nodes)
            )
            if child_id == len(self._nodes):
                self._nodes.append(_TrieNode())
            node = self._nodes[child_id]
            node.slack = max(node.slack, max_edits)
        if not term.endswith(SUFFIX_WILDCARD):
            if node.term is None:
                node.term, node.disguised = term, is_variant
        elif node.ending is None:
            node.ending = len(self._nodes)
            self._nodes.append(_TrieNode({}, term, max_edits, node.ending, is_variant))

    def _letters(self, text: str) -> np.ndarray:
        """Return the case-folded code points of a text, followed by a 0 sentinel."""
        code_points = np.frombuffer(f"{text} ".encode("utf-32-le"), "<u4")
        folded = self._folded[code_points]
        uncached = np.unique(code_points[folded < 0])
        if not len(uncached):
            return folded
        self._folded[uncached] = [_fold_case(code) for code in uncached.tolist()]
        return self._folded[code_points]

    def _reset(self) -> None:
        self._states = [b""]
        self._numbers = {b"": DEAD}
        self._transitions: dict[int, int] = {}
        self._accepted: dict[int, tuple[str, int]] = {}
        self._number(self._skip([(0, 0)]))

    def _follow(self, transition_keys: list[int]) -> list[int]:
        for key in set(transition_keys).difference(self._transitions):
            state_id, code_point = divmod(key, NUM_CODE_POINTS)
            self._transitions[key] = self._number(
                self._step(self._states[state_id], code_point)
            )
        return list(map(self._transitions.__getitem__, transition_keys))

    def _step(self, state: bytes, code_point: int) -> dict[int, int]:
        """Consume a character as a match, substitution or insertion, then apply deletions."""
        pending = []
        for node_id, edits in STATE_ENTRY.iter_unpack(state):
            node = self._nodes[node_id]
            if code_point in node.children:
                pending.append((node.children[code_point], edits))
            if node.ending == node_id:
                pending.append((node_id, edits))
            if edits < node.slack:
                pending += [
                    (next_id, edits + 1)
                    for next_id in (node_id, *node.children.values())
                ]
        return self._skip(pending)

    def _skip(self, pending: list[tuple[int, int]]) -> dict[int, int]:
        """Return the minimum edits to each pending node and to each node reachable by deletions."""
        edits_by_node: dict[int, int] = {}
        while pending:
            node_id, edits = pending.pop()
            node = self._nodes[node_id]
            if edits < edits_by_node.get(node_id, node.slack + 1):
                edits_by_node[node_id] = edits
                if node.ending is not None:
                    pending.append((node.ending, edits))
                if edits < node.slack:
                    pending += [
                        (child_id, edits + 1) for child_id in node.children.values()
                    ]
        return edits_by_node

    def _number(self, edits_by_node: dict[int, int]) -> int:
        state = b"".join(starmap(STATE_ENTRY.pack, sorted(edits_by_node.items())))
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            candidates = [
                (edits + self._nodes[node_id].disguised, self._ranks[term], term)
                for node_id, edits in edits_by_node.items()
                if (term := self._nodes[node_id].term) and edits <= allowed_edits(term)
            ]
            if candidates:
                preferred = [
                    hit
                    for hit in candidates
                    if not (hit[0] and hit[2].endswith(SUFFIX_WILDCARD))
                ]
                edits, _, term = min(preferred or candidates)
                self._accepted[self._numbers[state]] = (term, edits)
        return self._numbers[state]
