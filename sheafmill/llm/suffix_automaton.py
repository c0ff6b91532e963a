"""Word-level suffix automaton over a set of passages (Blumer et al., TCS 1985)."""

import pickle
from collections.abc import Hashable, Iterable, Sequence
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """Per-state transitions keyed by word, suffix links and longest-string lengths."""

    moves: list[dict]
    links: list[int]
    lengths: list[int]

    @classmethod
    def of(cls, passages: Iterable[Sequence[Hashable]]) -> "SuffixAutomaton":
        """Build the automaton in linear time. Matches never cross passage boundaries."""
        automaton, last = cls([{}], [-1], [0]), 0
        for passage in passages:
            for word in (*passage, None):
                last = automaton._extend(last, word)
        return automaton

    @classmethod
    def from_bytes(cls, data: bytes) -> "SuffixAutomaton":
        return cls(*pickle.loads(data))

    def to_bytes(self) -> bytes:
        return pickle.dumps(tuple(self))

    def matching_statistics(self, words: Iterable[Hashable]) -> list[int]:
        """Return, for each word, the length of the longest match that ends at that word."""
        transitions, links, lengths = self
        state, length, match_lengths = 0, 0, []
        for word in words:
            while state and word not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state].get(word, 0)
            length = length + 1 if state else 0
            match_lengths.append(length)
        return match_lengths

    def _extend(self, last: int, word: Hashable) -> int:
        transitions, links, lengths = self
        new_state = self._add_state({}, 0, lengths[last] + 1)
        state = last
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = links[state]
        if state >= 0:
            links[new_state] = target = transitions[state][word]
            if lengths[target] > lengths[state] + 1:
                clone = self._add_state(
                    transitions[target].copy(), links[target], lengths[state] + 1
                )
                links[new_state] = links[target] = clone
                while state >= 0 and transitions[state].get(word) == target:
                    transitions[state][word] = clone
                    state = links[state]
        return new_state

    def _add_state(self, transitions: dict, link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.moves) - 1
