"""All ways to build words from a vocabulary's pieces, for many words at once.

The lattice of a word has a place before, between and after its characters, and an
edge for each piece of the vocabulary that fits.  Edges of all words are found and
folded together, place by place, as numpy arrays.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Stands behind each word; above every character.
_END = 0x110000


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class Pieces:
    """A fixed vocabulary that can be looked up by many substrings at once."""

    def __init__(self, pieces: Sequence[str]):
        self.n, self.longest = len(pieces), max(map(len, pieces), default=1)
        bits = max(12, int(self.n * 16).bit_length())
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1
        self._keys = np.zeros(self.n + 1, np.uint64)
        self._slots = np.full(1 << bits, self.n, np.int32)
        for i, piece in enumerate(pieces):
            key = 0
            for c in piece:
                key = (key * int(_BASE) + ord(c) + 1) % 2**64
            self._keys[i] = key
            slot = (key * int(_BASE) % 2**64) >> int(self._shift)
            while self._slots[slot] != self.n:
                slot = (slot + 1) & self._mask
            self._slots[slot] = i

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The piece with each key, or ``n``."""
        slot = ((keys * _BASE) >> self._shift).astype(np.int64)
        found = self._slots[slot]
        wrong = np.flatnonzero((found != self.n) & (self._keys[found] != keys))
        while len(wrong):
            slot[wrong] = (slot[wrong] + 1) & self._mask
            found[wrong] = self._slots[slot[wrong]]
            wrong = wrong[(found[wrong] != self.n) & (self._keys[found[wrong]] != keys[wrong])]
        return found


class Lattice:
    """The lattices of some words.  A character without a piece of its own has an
    edge with the number ``pieces.n``, so every word has a way through."""

    def __init__(self, pieces: Pieces, words: Sequence[str]):
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.first = np.cumsum(sizes + 1) - sizes - 1
        self.last = self.first + sizes
        self.codes = np.full(int((sizes + 1).sum()), _END, np.uint32)
        inside = np.ones(len(self.codes), bool)
        inside[self.last] = False
        self.codes[inside] = _codes("".join(words))
        left = np.repeat(self.last, sizes + 1) - np.arange(len(self.codes))
        at, key = np.flatnonzero(inside), np.zeros(int(sizes.sum()), np.uint64)
        starts, found, lengths = [], [], []
        for length in range(1, pieces.longest + 1):
            fits = left[at] >= length
            at, key = at[fits], key[fits]
            if not len(at):
                break
            key = key * _BASE + self.codes[at + length - 1] + np.uint64(1)
            piece = pieces.find(key)
            there = piece < pieces.n if length > 1 else slice(None)
            starts.append(at[there])
            found.append(piece[there])
            lengths.append(np.full(len(starts[-1]), length))
        start, piece, length = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (starts, found, lengths))
        place = start + length - np.repeat(self.first, sizes + 1)[start]
        order = np.argsort(place * (pieces.longest + 1) + length, kind="stable")
        self.start, self.piece, self.end = start[order], piece[order], (start + length)[order]
        group = (place * (pieces.longest + 1) + length)[order]
        self._bounds = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)] if len(group) else []

    def steps(self) -> Iterator[slice]:
        """Edges by place and length; those of one step end at different places."""
        return map(slice, self._bounds[:-1], self._bounds[1:])

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """For every place the chance of its word so far, summed over all
        segmentations; a column for each column of ``chances`` (by piece)."""
        total = np.zeros((len(self.codes), chances.shape[1]))
        total[self.first] = 1
        for s in self.steps():
            total[self.end[s]] += total[self.start[s]] * chances[self.piece[s]]
        return total

    def expected(self, chances: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, each counted with its
        ``weights`` (a column per class), if pieces have the given ``chances``."""
        before, after = self.forward(chances[:, None])[:, 0], np.zeros(len(self.codes))
        after[self.last] = 1
        for s in reversed(list(self.steps())):
            after[self.start[s]] += after[self.end[s]] * chances[self.piece[s]]
        share = before[self.start] * chances[self.piece] * after[self.end]
        word = np.searchsorted(self.first, self.start, "right") - 1
        share /= before[self.last][word]
        return np.stack([np.bincount(self.piece, share * w[word], len(chances)) for w in weights.T], axis=1)

    def best(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's segmentation with the highest sum of ``scores``; of equal ones
        that with the longest last piece.

        Returns the pieces of all words in order, the place of each one's first
        character, and where each word's pieces begin (and the last one's end).
        """
        top = np.full(len(self.codes), -np.inf)
        top[self.first] = 0
        back, by = np.zeros(len(self.codes), np.int64), np.zeros(len(self.codes), np.int64)
        for s in self.steps():
            sums = top[self.start[s]] + scores[self.piece[s]]
            better = sums >= top[self.end[s]]
            at = self.end[s][better]
            top[at], back[at], by[at] = sums[better], self.start[s][better], self.piece[s][better]
        # All words go back one piece at a time.
        pieces, starts, words = [by[:0]], [back[:0]], [back[:0]]
        word, at = np.arange(len(self.first)), self.last
        while len(word := word[going := at > self.first[word]]):
            at = at[going]
            pieces.append(by[at])
            at = back[at]
            starts.append(at)
            words.append(word)
        start, word = np.concatenate(starts), np.concatenate(words)
        order = np.argsort(start)
        return np.concatenate(pieces)[order], start[order], np.searchsorted(word[order], np.arange(len(self.first) + 1))
