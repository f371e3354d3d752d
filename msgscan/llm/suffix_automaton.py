"""A word-level suffix automaton that recognises every contiguous word sequence in the passages added to it.

See Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text" (1985).
"""

from collections.abc import Hashable, Iterable


class SuffixAutomaton:
    def __init__(self):
        self._moves: list[dict[Hashable, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._last = 0

    def add(self, words: Iterable[bytes]) -> list[int]:
        """Add a passage and return its matching statistics against all preceding text, including its own prefix."""
        # A unique separator prevents matches from crossing passage boundaries.
        self._append(len(self._moves))
        return [self._append(word) for word in words]

    def matching_statistics(self, words: Iterable[bytes]) -> list[int]:
        """Return, for each word, the length of the longest sequence ending there that occurs in an added passage."""
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        state = match_length = 0
        match_lengths = []
        for word in words:
            while state and word not in transitions[state]:
                state = suffix_links[state]
                match_length = lengths[state]
            state = transitions[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            match_lengths.append(match_length)
        return match_lengths

    def _append(self, word: Hashable) -> int:
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        state, new_state = self._last, len(transitions)
        self._last = new_state
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = suffix_links[state]
        if state < 0:
            return 0

        target = transitions[state][word]
        match_length = lengths[state] + 1
        if lengths[target] == match_length:
            suffix_links[new_state] = target
            return match_length
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        suffix_links.append(suffix_links[target])
        lengths.append(match_length)
        suffix_links[target] = suffix_links[new_state] = clone
        while state >= 0 and transitions[state][word] == target:
            transitions[state][word] = clone
            state = suffix_links[state]
        return match_length
