"""A double-array trie over short sequences of numbers, searched for many positions at once."""

from __future__ import annotations

import numpy as np


class PhraseTrie:
    """Numbers the rows of ``phrases`` (distinct, all of one length, values from 1 to 65,535) from 0.

    Each value is a high and a low byte, so a node has at most 256 children. The child of
    ``state`` for a byte stands at ``base[state] + byte`` and names ``state`` in ``parent``.
    """

    def __init__(self, phrases: np.ndarray):
        rows = np.asarray(phrases, np.int64)
        digits = np.stack([rows >> 8, rows & 255], axis=2).reshape(len(rows), 2 * rows.shape[1])
        slots = 4096 + 4 * digits.size
        self.base, self.parent = np.zeros(slots, np.int64), np.full(slots, -1, np.int64)
        self.accepts = np.full(slots, -1, np.int64)
        taken = np.zeros(slots, bool)
        taken[:257] = True  # the root is 0, and a base may not fall below 0
        states = np.zeros(len(rows), np.int64)
        for column in digits.T:
            edges = np.unique(np.c_[states, column], axis=0)
            nodes, first, fan = np.unique(edges[:, 0], return_index=True, return_counts=True)
            start = 257
            for k in np.argsort(-fan, kind="stable")[:(fan > 1).sum()]:
                start = self._grow(taken, nodes[k], edges[first[k]:first[k] + fan[k], 1], start)
            lone = fan == 1
            places = np.flatnonzero(~taken)[:lone.sum()]
            self.base[nodes[lone]] = places - edges[first[lone], 1]
            self.parent[places] = nodes[lone]
            taken[places] = True
            states = self.base[states] + column
        self.accepts[states] = np.arange(len(rows))

    def _grow(self, taken: np.ndarray, node: int, children: np.ndarray, start: int) -> int:
        """Give ``node`` the first base from ``start`` on at which all its children find free places."""
        for start in [*range(start, len(taken) - 256, 256), *range(257, start, 256)]:
            base = start - children[0] + np.flatnonzero(~taken[start:start + 256])
            fits = ~taken[np.minimum(base[:, None] + children, len(taken) - 1)].any(axis=1)
            if fits.any():
                self.base[node] = base[fits.argmax()]
                places = self.base[node] + children
                self.parent[places], taken[places] = node, True
                return start
        raise MemoryError("the trie has no room for its phrases")

    def find(self, values: list[np.ndarray]) -> np.ndarray:
        """The number of the phrase at each position, or -1; ``values`` has one array for each of its places.

        All positions take a step together; those that leave the trie drop out.
        """
        found = np.full(len(values[0]), -1, np.int64)
        alive = np.flatnonzero(values[0])
        state = np.zeros(len(alive), np.int64)
        for value in values:
            for shift in (8, 0):
                step = self.base[state] + (value[alive] >> shift & 255)
                stays = self.parent[step] == state
                alive, state = alive[stays], step[stays]
        found[alive] = self.accepts[state]
        return found
