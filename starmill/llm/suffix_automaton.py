"""The generalised suffix automaton: the smallest automaton that accepts every substring of several sequences."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Each state groups substrings with the same end positions; its suffix link points to their next shorter suffix."""

    def __init__(self, sequences: Iterable[Sequence[Hashable]]):
        self._moves: list[dict[Hashable, int]] = [{}]
        self._link, self._longest = [-1], [0]
        prefixes = []
        for sequence_index, sequence in enumerate(sequences):
            state = ROOT
            for end, symbol in enumerate(sequence, 1):
                state = self._extend(state, symbol)
                prefixes.append((state, (sequence_index, end)))
        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state, end_position in prefixes:
            while state != ROOT:
                self._ends[state].append(end_position)
                state = self._link[state]

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[Hashable, int]
    ) -> int:
        self._longest.append(max_length)
        self._link.append(suffix_link)
        self._moves.append(transitions)
        return len(self._moves) - 1

    def _exact_target(self, state: int, symbol: Hashable) -> int:
        """Return the state whose longest string is that of ``state`` plus ``symbol``, cloning a state if needed."""
        target = self._moves[state][symbol]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            self._longest[state] + 1, self._link[target], dict(self._moves[target])
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(symbol) == target:
            self._moves[state][symbol] = clone
            state = self._link[state]
        return clone

    def _extend(self, state: int, symbol: Hashable) -> int:
        if symbol in self._moves[state]:
            return self._exact_target(state, symbol)
        new_state = self._add_state(self._longest[state] + 1, ROOT, {})
        while state >= 0 and symbol not in self._moves[state]:
            self._moves[state][symbol] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_target(state, symbol)
        return new_state

    def matching_statistics(
        self, symbols: Iterable[Hashable]
    ) -> Iterator[tuple[int, int]]:
        """After each symbol, yield the state and length of the longest suffix that occurs in an indexed sequence."""
        state, length = ROOT, 0
        for symbol in symbols:
            while state != ROOT and symbol not in self._moves[state]:
                state = self._link[state]
                length = self._longest[state]
            if symbol in self._moves[state]:
                state = self._moves[state][symbol]
                length = length + 1
            yield state, length

    def occurrences(
        self, state: int, length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Map each (sequence, end) to the length of the match's longest suffix there, if at least ``min_length``."""
        match_lengths: dict[tuple[int, int], int] = {}
        while length >= min_length:
            for end_position in self._ends[state]:
                match_lengths.setdefault(end_position, length)
            state = self._link[state]
            length = self._longest[state]
        return match_lengths
