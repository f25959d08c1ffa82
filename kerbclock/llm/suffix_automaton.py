"""A generalised suffix automaton over words (Blumer et al., 1987).

It accepts every word n-gram of its items, using at most two states per word. A state represents the
n-grams that share the same end positions: the suffixes of its longest n-gram that are longer than
the longest n-gram of its suffix link's target.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple


class Item(NamedTuple):
    name: Hashable
    words: Sequence[bytes]
    window: int  # number of consecutive words required for a match


class Matches(NamedTuple):
    longest: int  # length of the longest n-gram shared with any item, regardless of window size
    ranges: list[
        tuple[int, int]
    ]  # sorted, disjoint [start, end) word ranges of matched windows
    names: set[Hashable]  # names of the items with a matched window


class SuffixAutomaton:
    def __init__(self, items: Sequence[Item]):
        self._moves: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._length = [0]
        for item in items:
            state = 0
            for word in item.words:
                state = self._append(state, word)

        windows = defaultdict(lambda: defaultdict(set))
        for item in items:
            for state in self._window_states(item):
                windows[state][item.window].add(item.name)
        self._windows = {
            state: dict(names_by_size) for state, names_by_size in windows.items()
        }
        # Output links: the nearest state along the suffix links, itself included, with a window.
        self._report = [0] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._length.__getitem__):
            self._report[state] = (
                state if state in windows else self._report[self._link[state]]
            )

    def _new_state(self, transitions: dict[bytes, int], link: int, length: int) -> int:
        self._moves.append(transitions)
        self._link.append(link)
        self._length.append(length)
        return len(self._link) - 1

    def _append(self, last: int, word: bytes) -> int:
        if word in self._moves[last]:
            return self._split(last, word)
        new_state = self._new_state({}, 0, self._length[last] + 1)
        while last >= 0 and word not in self._moves[last]:
            self._moves[last][word] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._split(last, word)
        return new_state

    def _split(self, source: int, word: bytes) -> int:
        """Get or create the state whose longest n-gram is that of ``source`` plus ``word``."""
        target = self._moves[source][word]
        length = self._length[source] + 1
        if self._length[target] == length:
            return target
        clone = self._new_state(dict(self._moves[target]), self._link[target], length)
        self._link[target] = clone
        while source >= 0 and self._moves[source].get(word) == target:
            self._moves[source][word] = clone
            source = self._link[source]
        return clone

    def _window_states(self, item: Item) -> Iterator[int]:
        state = 0
        for n_read, word in enumerate(item.words, 1):
            state = self._moves[state][word]
            while self._length[self._link[state]] >= item.window:
                state = self._link[state]
            if n_read >= item.window:
                yield state

    def scan(self, words: Iterable[bytes]) -> Matches:
        """Scan words in linear time, tracking the longest match that ends at each position."""
        transitions = self._moves
        link = self._link
        length = self._length
        output_link = self._report
        ranges, seen = [], set()
        state = match_length = longest = 0
        for end, word in enumerate(words, 1):
            while (target := transitions[state].get(word)) is None and state:
                state = link[state]
                match_length = length[state]
            if target is None:
                continue
            state = target
            match_length += 1
            if match_length > longest:
                longest = match_length
            if output_link[state]:
                for output_state, size in self._windows_ending(state, match_length):
                    seen.add((output_state, size))
                    _append_range(ranges, end - size, end)
        names = set().union(
            *(self._windows[output_state][size] for output_state, size in seen)
        )
        return Matches(longest, ranges, names)

    def _windows_ending(
        self, state: int, match_length: int
    ) -> Iterator[tuple[int, int]]:
        output_state = self._report[state]
        while output_state:
            yield from (
                (output_state, size)
                for size in self._windows[output_state]
                if size <= match_length
            )
            output_state = self._report[self._link[output_state]]


def _append_range(ranges: list[tuple[int, int]], start: int, end: int) -> None:
    """Append a range, merging overlapping or adjacent ones. Ranges must arrive in ``end`` order."""
    while ranges and ranges[-1][1] >= start:
        start = min(start, ranges.pop()[0])
    ranges.append((start, end))


def merge_ranges(ranges: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges, key=lambda bounds: bounds[1]):
        _append_range(merged, start, end)
    return merged
