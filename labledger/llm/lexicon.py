"""Fuzzy term matching by intersecting a word's Levenshtein automaton with a trie of terms.

A state of the intersection is a trie node paired with the edit distance needed to reach it. The
set of active states depends only on the prefix read so far, so each set is computed once and
cached. Most words are rejected after a few dictionary lookups.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

_MAX_CACHED_TRANSITIONS = 200_000


def max_edit_distance(term: str) -> int:
    """Return the edit distance allowed for ``term``; lower for short terms to avoid false positives."""
    return 0 if len(term) < 4 else 1 if len(term) < 8 else 2


@dataclass(eq=False, slots=True)
class _TrieNode:
    children: dict[str, _TrieNode] = field(default_factory=dict)
    term: str | None = None
    # Maximum edit distance allowed by any term in this node's subtree.
    allowance: int = 0


@dataclass(eq=False, slots=True)
class _AutomatonState:
    edits: dict[_TrieNode, int]
    match: tuple[int, str] | None
    following: dict[str, _AutomatonState] = field(default_factory=dict)


class Lexicon:
    """A set of terms, each matching words within its ``max_edit_distance``."""

    def __init__(self, terms: Iterable[str]) -> None:
        self._root = _TrieNode()
        for term in terms:
            path = [self._root]
            for char in term:
                path.append(path[-1].children.setdefault(char, _TrieNode()))
            path[-1].term = term
            for node in path:
                node.allowance = max(node.allowance, max_edit_distance(term))
        self._forget()

    def nearest(self, word: str) -> tuple[int, str] | None:
        """Return (edit distance, term) for the closest match, or None. Ties break by sort order."""
        if self._n_steps > _MAX_CACHED_TRANSITIONS:
            self._forget()
        state = self._start
        for char in word:
            state = state.following.get(char) or self._step(state, char)
            if not state.edits:
                return None
        return state.match

    def _forget(self) -> None:
        self._states: dict[frozenset, _AutomatonState] = {}
        self._n_steps = 0
        self._start = self._state([(self._root, 0)])

    def _step(self, state: _AutomatonState, char: str) -> _AutomatonState:
        """Compute and cache the transition on ``char`` as an insertion, match or substitution."""
        candidates = [(node, distance + 1) for node, distance in state.edits.items()]
        for node, distance in state.edits.items():
            candidates += [
                (child, distance + (edge != char))
                for edge, child in node.children.items()
            ]
        self._n_steps += 1
        state.following[char] = self._state(candidates)
        return state.following[char]

    def _state(self, candidates: list[tuple[_TrieNode, int]]) -> _AutomatonState:
        """Return the state for the candidates within the edit limit, expanded with deletions."""
        edits: dict[_TrieNode, int] = {}
        while candidates:
            node, distance = candidates.pop()
            if distance < edits.get(node, node.allowance + 1):
                edits[node] = distance
                candidates += [
                    (child, distance + 1) for child in node.children.values()
                ]
        terminals = [
            (distance, node.term) for node, distance in edits.items() if node.term
        ]
        match = min(
            (pair for pair in terminals if pair[0] <= max_edit_distance(pair[1])),
            default=None,
        )
        return self._states.setdefault(
            frozenset(edits.items()), _AutomatonState(edits, match)
        )
