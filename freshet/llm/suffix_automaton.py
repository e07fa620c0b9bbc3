"""The minimal automaton that accepts every substring of a set of token sequences.

This is the generalised suffix automaton, or directed acyclic word graph, of Blumer et al. (1987).
"""

from collections.abc import Iterable, Iterator

ROOT = 0


class SuffixAutomaton:
    """Suffix automaton in which each state represents the substrings with the same end positions.

    `lengths` holds the length of each state's longest substring. `links` holds its suffix link:
    the state of the longest suffix that ends at more positions, or -1 for the root.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]):
        self.lengths, self.links = [0], [-1]
        self._moves: list[dict[int, int]] = [{}]
        for tokens in sequences:
            state = ROOT
            for token in tokens:
                state = self._extend(state, token)

    def walk(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        transitions = self._moves
        state = ROOT
        match_length = 0
        for token in tokens:
            while state != ROOT and token not in transitions[state]:
                state = self.links[state]
                match_length = self.lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                match_length = match_length + 1
            yield state, match_length

    def windows(self, tokens: Iterable[int], window_size: int) -> Iterator[int]:
        """Yield the state of each window of `window_size` tokens in an already indexed sequence."""
        state = ROOT
        for count, token in enumerate(tokens, 1):
            state = self._moves[state][token]
            while self.lengths[self.links[state]] >= window_size:
                state = self.links[state]
            if count >= window_size:
                yield state

    def _extend(self, last: int, token: int) -> int:
        if token in self._moves[last]:
            return self._successor(last, token)
        new_state = self._add(self.lengths[last] + 1, ROOT, {})
        while last >= 0 and token not in self._moves[last]:
            self._moves[last][token] = new_state
            last = self.links[last]
        if last >= 0:
            self.links[new_state] = self._successor(last, token)
        return new_state

    def _successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is `state`'s plus `token`, cloning if needed."""
        target = self._moves[state][token]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add(
            self.lengths[state] + 1, self.links[target], dict(self._moves[target])
        )
        self.links[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self.links[state]
        return clone

    def _add(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.lengths.append(length)
        self.links.append(link)
        self._moves.append(transitions)
        return len(self.lengths) - 1
