"""A hierarchical index over 64-bit fingerprints in Gray order.

Neighbours in Gray order agree in most bits.  A node stands for some neighbours
and keeps the bits that they all share, less those that a node above keeps
already.  On the way down a search adds up the differences in each node's own
bits, and leaves a whole group as soon as they exceed the limit.
"""

from __future__ import annotations

import numpy as np

CHILDREN = 8
#: Fingerprints that search together, which bounds the arrays of a search.
BLOCK = 8192


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """The place of each number in the Gray code's order."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Groups fingerprints that are linked through steps of few differing bits."""

    def __init__(self, prints: np.ndarray):
        self.prints = np.unique(prints)
        self.prints = self.prints[np.argsort(gray_rank(self.prints))]
        masks = np.full(len(self.prints), ~np.uint64(0))
        patterns = self.prints
        levels = [[masks, patterns]]
        while len(masks) > CHILDREN:
            pad = (0, -len(masks) % CHILDREN)
            m, p = (np.pad(x, pad, mode="edge").reshape(-1, CHILDREN) for x in (masks, patterns))
            masks = np.bitwise_and.reduce(m, axis=1) & ~np.bitwise_or.reduce(p ^ p[:, :1], axis=1)
            patterns = p[:, 0]
            levels[-1][0] = levels[-1][0] & ~np.repeat(masks, CHILDREN)[: len(levels[-1][0])]
            levels.append([masks, patterns])
        self.levels = levels[::-1]

    def _near(self, first: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (a, b) of places with at most ``limit`` differing bits, a in the
        block that begins at ``first``."""
        asked = self.prints[first : first + BLOCK]
        top = len(self.levels[0][0])
        query, node = np.repeat(np.arange(len(asked)), top), np.tile(np.arange(top), len(asked))
        so_far = np.zeros(len(query), np.uint8)
        for depth, (masks, patterns) in enumerate(self.levels):
            if depth:
                query, so_far = np.repeat(query, CHILDREN), np.repeat(so_far, CHILDREN)
                node = (node[:, None] * CHILDREN + np.arange(CHILDREN)).ravel()
                there = node < len(masks)
                query, so_far, node = query[there], so_far[there], node[there]
            so_far = so_far + np.bitwise_count((asked[query] ^ patterns[node]) & masks[node])
            near = so_far <= limit
            query, so_far, node = query[near], so_far[near], node[near]
        return query + first, node

    def groups(self, limit: int) -> np.ndarray:
        """For each of ``prints``, the place of its group's first member."""
        root = np.arange(len(self.prints))
        for first in range(0, len(root), BLOCK):
            a, b = self._near(first, limit)
            while True:
                x, y = root[a], root[b]
                apart = x != y
                if not apart.any():
                    break
                np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
                while not np.array_equal(up := root[root], root):
                    root = up
        return root
