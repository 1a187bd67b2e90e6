"""A suffix automaton over the word sequences of several items."""

from __future__ import annotations

import numpy as np

# Slots of the table that tells in one step whether two words can follow each other.
_PAIR_SLOTS = 1 << 22


class SuffixAutomaton:
    """Finds where a word stream repeats `window` consecutive words of an item, or a whole shorter item.

    Every run of words that occurs in some item is a path from the root.  A state
    stands for all runs with the same occurrences; its link leads to the longest
    suffix with more of them.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.items: list[set] = [set()]
        whole: dict[int, list[tuple[int, str | None]]] = {}
        self.pairs = np.zeros(_PAIR_SLOTS, dtype=bool)
        self.shortest = window
        for item_id, words in items:
            if not words:
                continue
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]
            state = 0
            for word in ids:
                state = self._extend(state, word)
                self.items[state].add(item_id)
            if len(ids) < window:
                whole.setdefault(state, []).append((len(ids), item_id))
                self.shortest = min(self.shortest, len(ids))
            codes = np.array(ids, dtype=np.int64)
            self.pairs[_pair_slot(codes[:-1], codes[1:])] = True
        by_length = sorted(range(1, len(self.length)), key=self.length.__getitem__)
        for state in reversed(by_length):
            if self.length[self.link[state]] >= window:
                self.items[self.link[state]] |= self.items[state]
            elif self.length[state] < window:
                self.items[state] = set()
        # The state of the last `window` words, and the whole short items that end in each state.
        self.last_window = list(range(len(self.length)))
        self.whole: list[tuple] = [()] * len(self.length)
        for state in by_length:
            up = self.link[state]
            if self.length[up] >= window:
                self.last_window[state] = self.last_window[up]
            self.whole[state] = self.whole[up] + tuple(whole.get(state, ()))

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            old = self.next[last][word]
            return old if self.length[old] == self.length[last] + 1 else self._clone(last, word, old)
        new = self._state(self.length[last] + 1, {}, 0)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last != -1:
            old = self.next[last][word]
            self.link[new] = old if self.length[old] == self.length[last] + 1 else self._clone(last, word, old)
        return new

    def _clone(self, last: int, word: int, old: int) -> int:
        clone = self._state(self.length[last] + 1, dict(self.next[old]), self.link[old])
        self.link[old] = clone
        while last != -1 and self.next[last].get(word) == old:
            self.next[last][word] = clone
            last = self.link[last]
        return clone

    def _state(self, length: int, follow: dict[int, int], link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        self.items.append(set())
        return len(self.length) - 1

    def possible_runs(self, ids: np.ndarray) -> list[tuple[int, int]]:
        """Ranges of `ids` (-1: unknown word) whose neighbouring words may all follow each other in an item."""
        if not len(ids):
            return []
        joined = np.zeros(len(ids) + 1, dtype=bool)
        joined[1:-1] = (ids[:-1] >= 0) & (ids[1:] >= 0) & self.pairs[_pair_slot(ids[:-1], ids[1:])]
        cuts = np.flatnonzero(~joined)
        starts, ends = cuts[:-1], cuts[1:]
        long = (ends - starts >= self.shortest) & (ids[starts] >= 0)
        return list(zip(starts[long].tolist(), ends[long].tolist()))

    def matches(self, ids: list[int]) -> list[tuple[int, int, set]]:
        """(start, end, item ids) of every occurrence, tracking the longest match that ends at each word."""
        found, state, length = [], 0, 0
        for at, word in enumerate(ids):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            if length >= self.window:
                found.append((at + 1 - self.window, at + 1, self.items[self.last_window[state]]))
            for size, item_id in self.whole[state]:
                if size <= length:
                    found.append((at + 1 - size, at + 1, {item_id}))
        return found


def _pair_slot(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first * 1_000_003 + second) % _PAIR_SLOTS
