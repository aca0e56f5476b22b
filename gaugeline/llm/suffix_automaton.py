"""A suffix automaton (Blumer et al., 1985) over the words of one shard's passages."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """An index of all word-level substrings and the end position of each one's first occurrence.

    Each passage is a ``(position, words)`` pair, where ``position`` is the corpus position of its
    first word. Passages must be sorted by position.
    """

    def __init__(self, passages: Iterable[tuple[int, Sequence[Hashable]]]) -> None:
        tokens, first_ends = [], [0]
        for position, words in passages:
            # None is a sentinel that matches no word, so matches cannot cross passage boundaries.
            tokens += [*words, None]
            first_ends += range(position, position + len(words) + 1)

        # State n represents the prefix of length n. These are preallocated; clones are appended.
        transitions = [{word: target} for target, word in enumerate(tokens, 1)] + [{}]
        suffix_links = [-1] + [0] * len(tokens)
        lengths = list(range(len(transitions)))
        for current, word in enumerate(tokens, 1):
            state = suffix_links[current - 1]
            while (
                state >= 0
                and (next_state := transitions[state].setdefault(word, current))
                == current
            ):
                state = suffix_links[state]
            if state < 0:
                continue

            suffix_links[current] = next_state
            if lengths[next_state] > lengths[state] + 1:
                clone = len(transitions)
                transitions.append(transitions[next_state].copy())
                suffix_links.append(suffix_links[next_state])
                lengths.append(lengths[state] + 1)
                first_ends.append(first_ends[next_state])
                suffix_links[next_state] = suffix_links[current] = clone
                while state >= 0 and transitions[state][word] == next_state:
                    transitions[state][word] = clone
                    state = suffix_links[state]
        self._tables = transitions, suffix_links, lengths, first_ends

    def matching_statistics(
        self, position: int, words: Sequence[Hashable]
    ) -> list[int]:
        """Return the length of the longest substring ending at each word that also ends earlier."""
        transitions, suffix_links, lengths, first_ends = self._tables
        state = match_length = 0
        match_lengths = []
        for end, word in enumerate(words, position):
            while (next_state := transitions[state].get(word)) is None or first_ends[
                next_state
            ] >= end:
                if not state:
                    break
                state = suffix_links[state]
                match_length = lengths[state]
            else:
                state = next_state
                match_length += 1
            match_lengths.append(match_length)
        return match_lengths

    def repeated_spans(
        self, position: int, words: Sequence[Hashable], min_words: int
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(start, end)`` for maximal substrings of at least ``min_words`` seen earlier."""
        match_lengths = [*self.matching_statistics(position, words), 0]
        for end in range(min_words, len(match_lengths)):
            match_length = match_lengths[end - 1]
            if match_length >= min_words and match_lengths[end] <= match_length:
                yield end - match_length, end
