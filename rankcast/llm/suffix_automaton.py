"""A word-level generalised suffix automaton that tracks each phrase's earliest document."""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """Per-state transitions, suffix links, longest phrase lengths and earliest document ids."""

    moves: list[dict]
    links: list[int]
    lengths: list[int]
    owners: list[int | None]

    @classmethod
    def of(
        cls, passages: Iterable[tuple[int, Sequence[Hashable]]]
    ) -> "SuffixAutomaton":
        """Build in linear time from ``(doc_id, words)`` pairs, which must be sorted by id."""
        transitions, links, lengths, doc_ids = automaton = cls([{}], [-1], [0], [None])
        for doc_id, words in passages:
            last = 0
            for word in words:
                if word in transitions[last]:
                    last = automaton._state_after(last, word)
                    continue
                state, last = last, len(transitions)
                transitions.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                doc_ids.append(doc_id)
                while state >= 0 and word not in transitions[state]:
                    transitions[state][word] = last
                    state = links[state]
                if state >= 0:
                    links[last] = automaton._state_after(state, word)
        return automaton

    def matching_statistics(
        self, words: Sequence[Hashable], before_id: int
    ) -> Iterator[int]:
        """Yield the longest match length ending at each word, for document ids below ``before_id``."""
        transitions, links, lengths, doc_ids = self
        state = length = 0
        for word in words:
            while True:
                next_state = transitions[state].get(word)
                if next_state and doc_ids[next_state] < before_id:
                    state, length = next_state, length + 1
                    break
                if not state:
                    break
                state = links[state]
                length = lengths[state]
            yield length

    def maximal_spans(
        self, words: Sequence[Hashable], before_id: int, min_words: int
    ) -> dict[int, int]:
        """Return ``{start: end}`` for every maximal match of at least ``min_words`` words."""
        matches = enumerate(self.matching_statistics(words, before_id), 1)
        return {end - length: end for end, length in matches if length >= min_words}

    def _state_after(self, state: int, word: Hashable) -> int:
        """Return the state whose longest phrase is ``state``'s plus ``word``, cloning if needed."""
        transitions, links, lengths, doc_ids = self
        target = transitions[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        doc_ids.append(doc_ids[target])
        links[target] = clone
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = links[state]
        return clone
