"""A generalised suffix automaton over word ids, for finding substrings of indexed items in texts.

See Blumer et al., "Complete Inverted Files for Efficient Text Retrieval and Analysis" (1987).

Its memory footprint limits how many items can be searched for in one pass over a corpus. Most
states have a single transition, so each state's first transition is stored in flat arrays, and only
states with more get a dict of their own.
"""

from array import array
from collections.abc import Iterable, Iterator, Sequence
from types import MappingProxyType

import numpy as np

from hearthwatt.llm.words import flag_changes

# No transition leads to the root, so it doubles as the sentinel for a missing transition.
ROOT = 0
_NO_WORD = -1
_NO_TRANSITIONS = MappingProxyType({})


class SuffixAutomaton:
    """Recognises every word-level substring of every item, with at most two states per word.

    A state represents the substrings that share a set of end positions. Its suffix link in
    ``_links`` points to their longest suffix with more end positions. Each item has a minimum
    length, in words, that a substring must reach to count as a match.
    """

    def __init__(self, items: Sequence[Sequence[int]], min_lengths: Sequence[int]):
        self._first_words = array("i", [_NO_WORD])
        self._first_targets = array("i", [ROOT])
        self._further_moves = [_NO_TRANSITIONS]
        self._links = array("i", [-1])
        self._longest = array("i", [0])
        for item in items:
            state = ROOT
            for word in item:
                state = self._extend(state, word)
        self._index_windows(items, min_lengths)

    def quotations(
        self, words: Iterable[int]
    ) -> Iterator[tuple[int, int, Sequence[int]]]:
        """Scan ``words``, yielding the range [start, end) and items of each minimum-length match.

        The longest match ending at each word is tracked in amortised constant time per word.
        A longer match is reported as the overlapping minimum-length matches it contains.
        """
        transition = self._move
        links = self._links
        max_lengths = self._longest
        output_links = self._nearest
        state, match_length = ROOT, 0
        for end, word in enumerate(words, 1):
            while not (target := transition(state, word)) and state:
                state = links[state]
                match_length = max_lengths[state]
            state = target
            match_length = match_length + 1 if target else 0
            suffix = output_links[state]
            while suffix:
                for window in range(
                    self._first_windows[suffix], self._first_windows[suffix + 1]
                ):
                    if self._lengths[window] <= match_length:
                        low, high = self._first_items[window : window + 2]
                        yield end - self._lengths[window], end, self._items[low:high]
                suffix = output_links[links[suffix]]

    def _index_windows(
        self, items: Sequence[Sequence[int]], min_lengths: Sequence[int]
    ) -> None:
        """Index each state's *windows* (minimum-length matches) and the items they belong to.

        ``_nearest`` holds the output links: for each state, the first state on its suffix-link
        chain, itself included, that has a window.
        """
        states, item_indices = array("i"), array("i")
        for item_idx, (item, length) in enumerate(zip(items, min_lengths, strict=True)):
            item_states = set(self._window_states(item, length))
            states.extend(item_states)
            item_indices.extend([item_idx] * len(item_states))
        states = np.asarray(states)
        item_indices = np.asarray(item_indices)
        lengths = np.array(min_lengths, np.int32)[item_indices]
        order = np.lexsort((lengths, states))
        group_starts = np.flatnonzero(flag_changes(states[order], lengths[order]))
        windows = order[group_starts]
        all_states = np.arange(len(self._links) + 1, dtype=np.int32)
        self._items, self._first_items = _to_flat_array(
            item_indices[order]
        ), _to_flat_array(np.append(group_starts, len(order)))
        self._lengths = _to_flat_array(lengths[windows])
        self._first_windows = _to_flat_array(
            np.searchsorted(states[windows], all_states)
        )

        self._nearest = array("i", [ROOT]) * len(self._links)
        for state in _to_flat_array(np.argsort(self._longest))[1:]:
            has_windows = self._first_windows[state] < self._first_windows[state + 1]
            self._nearest[state] = (
                state if has_windows else self._nearest[self._links[state]]
            )

    def _window_states(self, item: Sequence[int], length: int) -> Iterator[int]:
        state = ROOT
        for end, word in enumerate(item, 1):
            state = self._move(state, word)
            while self._longest[self._links[state]] >= length:
                state = self._links[state]
            if end >= length:
                yield state

    def _move(self, state: int, word: int) -> int:
        if self._first_words[state] == word:
            return self._first_targets[state]
        extra_transitions = self._further_moves[state]
        return extra_transitions[word] if word in extra_transitions else ROOT

    def _set_move(self, state: int, word: int, target: int) -> None:
        if self._first_words[state] in (_NO_WORD, word):
            self._first_words[state], self._first_targets[state] = word, target
        elif self._further_moves[state]:
            self._further_moves[state][word] = target
        else:
            self._further_moves[state] = {word: target}

    def _extend(self, last: int, word: int) -> int:
        if self._move(last, word):
            return self._exact_target(last, word)
        new_state = self._add_state(self._longest[last] + 1, ROOT)
        state = last
        while state >= 0 and not self._move(state, word):
            self._set_move(state, word, new_state)
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: int) -> int:
        """Return the state whose longest substring is that of ``state`` followed by ``word``.

        Clones the transition's target if it also represents longer substrings.
        """
        target = self._move(state, word)
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(length, self._links[target])
        self._set_move(clone, self._first_words[target], self._first_targets[target])
        self._further_moves[clone] = (
            dict(self._further_moves[target]) or _NO_TRANSITIONS
        )
        self._links[target] = clone
        while state >= 0 and self._move(state, word) == target:
            self._set_move(state, word, clone)
            state = self._links[state]
        return clone

    def _add_state(self, max_length: int, suffix_link: int) -> int:
        self._longest.append(max_length)
        self._links.append(suffix_link)
        self._first_words.append(_NO_WORD)
        self._first_targets.append(ROOT)
        self._further_moves.append(_NO_TRANSITIONS)
        return len(self._links) - 1


def _to_flat_array(values: np.ndarray) -> array:
    """Convert to an ``array.array``, which has faster scalar access than a NumPy array."""
    return array("i", values.astype(np.intc).tobytes())
