"""Levenshtein automata intersected with a trie of terms (Schulz and Mihov, 2002).

Each state maps the trie nodes reachable from the input so far to their minimum edit distance.
All states are precomputed, so matching a word against the whole lexicon costs one transition
table lookup per character.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

SUFFIX_WILDCARD = "*"

_DEAD, _START = 0, 1
_NO_TERM = -1


class FuzzyLexicon(NamedTuple):
    """DFA for fuzzy term matching. Symbol 0 represents any character not used by a term."""

    symbol_of_code: np.ndarray
    moves: np.ndarray
    term: np.ndarray
    edits: np.ndarray

    @classmethod
    def build(cls, terms: Sequence[str], max_edits: Sequence[int]) -> "FuzzyLexicon":
        """Build a DFA that accepts each term within its maximum Levenshtein distance.

        A term ending in ``SUFFIX_WILDCARD`` is a prefix match: trailing characters cost no edits.
        """
        trie = _Trie(terms, max_edits)
        symbols = {char: n for n, char in enumerate(sorted(set("".join(terms))), 1)}
        states = [{}, trie.reach({}, [(0, 0)])]
        state_ids = {
            frozenset(state.items()): state_id for state_id, state in enumerate(states)
        }

        def get_or_add_state(state: dict[int, int]) -> int:
            state_id = state_ids.setdefault(frozenset(state.items()), len(states))
            if state_id == len(states):
                states.append(state)
            return state_id

        transitions = []
        while len(transitions) < len(states):
            mismatch_state, states_by_char = trie.steps(states[len(transitions)])
            row = np.full(len(symbols) + 1, get_or_add_state(mismatch_state), np.int32)
            for char, state in states_by_char.items():
                row[symbols[char]] = get_or_add_state(state)
            transitions.append(row)

        symbol_of_code = np.zeros(max(map(ord, symbols), default=0) + 2, np.int32)
        symbol_of_code[list(map(ord, symbols))] = list(symbols.values())
        edits, term_ids = np.array(
            [trie.nearest_term(state) for state in states], np.int32
        ).T
        return cls(symbol_of_code, np.array(transitions), term_ids, edits)

    def match(
        self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return word indices, term indices and edit distances for the words that match a term.

        Each word is ``codes[start:end]`` and matches its closest term, with ties broken by term
        order. Matching is vectorized across all words.
        """
        final_states = np.full(len(starts), _DEAD, np.int32)
        word_ids = np.arange(len(starts))
        positions = starts
        states = np.full(len(starts), _START, np.int32)
        while len(word_ids):
            symbols = self.symbol_of_code.take(codes.take(positions), mode="clip")
            states = self.moves.take(states * self.moves.shape[1] + symbols)
            final_states[word_ids] = states
            active = np.flatnonzero((states != _DEAD) & (positions + 1 < ends))
            word_ids = word_ids.take(active)
            states = states.take(active)
            positions = positions.take(active) + 1
            ends = ends.take(active)
        matched = np.flatnonzero(self.term.take(final_states) != _NO_TERM)
        return (
            matched,
            self.term[final_states[matched]],
            self.edits[final_states[matched]],
        )


class _Trie:
    def __init__(self, terms: Sequence[str], max_edits: Sequence[int]):
        self._children: list[dict[str, int]] = [{}]
        self._budget_below = [max(max_edits, default=0)]
        self._budgets = max_edits
        self._term_at: dict[int, int] = {}
        for term_id, (term, edit_limit) in enumerate(zip(terms, max_edits)):
            node = 0
            for char in term:
                node = self._children[node].setdefault(char, len(self._children))
                if node == len(self._children):
                    self._children.append({})
                    self._budget_below.append(0)
                self._budget_below[node] = max(self._budget_below[node], edit_limit)
            self._term_at.setdefault(node, term_id)
        self._endings = {
            edges[SUFFIX_WILDCARD]
            for edges in self._children
            if SUFFIX_WILDCARD in edges
        }

    def reach(
        self, state: dict[int, int], pending: list[tuple[int, int]]
    ) -> dict[int, int]:
        """Return ``state`` extended with the epsilon closure of the ``(node, edits)`` pairs."""
        state = dict(state)
        while pending:
            node, edits = pending.pop()
            if edits <= self._budget_below[node] and edits < state.get(node, edits + 1):
                state[node] = edits
                if SUFFIX_WILDCARD in self._children[node]:
                    pending.append((self._children[node][SUFFIX_WILDCARD], edits))
                if edits < self._budget_below[node]:
                    pending += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        return state

    def steps(
        self, state: dict[int, int]
    ) -> tuple[dict[int, int], dict[str, dict[int, int]]]:
        """Return the next state on a mismatch, and the next state for each matching character."""
        edited, matched = [], {}
        for node, edits in state.items():
            if node in self._endings:
                edited.append((node, edits))
            if edits < self._budget_below[node]:
                edited += [
                    (target, edits + 1)
                    for target in (node, *self._children[node].values())
                ]
            for char, child in self._children[node].items():
                matched.setdefault(char, []).append((child, edits))
        mismatch = self.reach({}, edited)
        return mismatch, {
            char: self.reach(mismatch, targets) for char, targets in matched.items()
        }

    def nearest_term(self, state: dict[int, int]) -> tuple[int, int]:
        """Return ``(edits, term)`` for the closest term accepted in this state."""
        terminals = [
            (state[node], self._term_at[node])
            for node in state
            if node in self._term_at
        ]
        accepted = [
            (edits, term) for edits, term in terminals if edits <= self._budgets[term]
        ]
        return min(accepted, default=(0, _NO_TERM))
