"""A compact lexicon from words to token ids: a minimal acyclic automaton in one flat array.

Words share both their beginnings and their endings. Each transition carries the number of words
that sort before those it leads to, so the numbers along a word's path add up to the word's place
in sorted order, which is also the place of its token ids.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


def build(entries: Iterable[tuple[bytes, list[int]]]) -> np.ndarray:
    """The automaton of (word, token ids) entries with distinct, non-empty words."""
    entries = sorted(entries)
    states: dict[tuple, int] = {}  # (ends a word, transitions) -> number
    below: list[int] = []  # words that can be completed from a state
    moves: list[tuple[bool, tuple[tuple[int, int], ...]]] = []

    def number(ends: bool, out: list[tuple[int, int]]) -> int:
        state = (ends, tuple(out))
        if state not in states:
            states[state] = len(moves)
            moves.append(state)
            below.append(ends + sum(below[to] for _, to in out))
        return states[state]

    path: list[list] = [[False, []]]  # the unfinished states of the latest word
    last = b""
    for word, _ in [*entries, (b"", [])]:
        same = next((i for i, (x, y) in enumerate(zip(word, last)) if x != y), min(len(word), len(last)))
        while len(path) > same + 1:
            finished = number(*path.pop())
            path[-1][1].append((last[len(path) - 1], finished))
        path += [[False, []] for _ in word[same:]]
        if word:
            path[-1][0] = True
        last = word
    root = number(*path[0])

    keys, targets, skips = [], [], []
    for state, (ends, out) in enumerate(moves):
        skip = int(ends)
        for byte, to in out:
            keys.append(state << 8 | byte)
            targets.append(to)
            skips.append(skip)
            skip += below[to]
    lengths = [len(ids) for _, ids in entries]
    parts = [keys, targets, skips, [ends for ends, _ in moves], lengths, [x for _, ids in entries for x in ids]]
    return np.concatenate([np.array([root, *map(len, parts)]), *(np.array(p, np.int64) for p in parts)]).astype(np.int32)


class Lexicon:
    """Reads the array that `build` makes, which can lie in a memory-mapped file."""

    def __init__(self, packed: np.ndarray):
        self.root, sizes = int(packed[0]), packed[1:7]
        self.keys, self.targets, self.skips, self.ends, self.lengths, self.ids = np.split(packed[7:], np.cumsum(sizes)[:-1])

    def find(self, words: list[bytes]) -> np.ndarray:
        """The place of each word in sorted order, or -1 if the lexicon lacks it."""
        place = np.zeros(len(words), np.int32)
        if not words or not len(self.keys):
            return place - 1
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts, letters = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(words), np.uint8)
        state, live, at = np.full(len(words), self.root, np.int32), np.arange(len(words)), 0
        while True:  # all words take their next step together
            done = lengths[live] == at
            place[live[done & (self.ends[state[live]] == 0)]] = -1
            live = live[~done]
            if not len(live):
                return place
            wanted = state[live] << 8 | letters[starts[live] + at]
            found = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            known = self.keys[found] == wanted
            place[live[~known]] = -1
            live, found = live[known], found[known]
            place[live] += self.skips[found]
            state[live] = self.targets[found]
            at += 1
