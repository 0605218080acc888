"""Hashes of all words and word windows of many texts at once, in numpy.

A word is a run of bytes other than ASCII white space.  Its hash is a polynomial
over its bytes, taken from one running sum over the whole batch, so the cost is a
few array operations per byte and none per word.  Polynomials modulo a power of two are
equal for some long words built from two parts in turn, so long words are hashed one by one.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_random = np.random.default_rng(7)
#: A random number for each byte value; odd multipliers for bytes and for words.
_BYTE = _random.integers(0, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
FIRST, SECOND = (np.uint64(x | 1) for x in _random.integers(0, 2**64, 2, np.uint64))
#: Bytes of a word from which it is hashed on its own.
LONG_WORD = 48
#: Text bytes that are hashed together; arrays take about forty times as much.
BATCH_BYTES = 1 << 20


@dataclass
class Words:
    """The words of some texts: hash, text number, and place in ``data``."""

    hashes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hashed(data: np.ndarray, offsets: np.ndarray) -> Words:
    inside = ~SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = offsets[1:] > offsets[:-1]
    for edge, at in ((first, offsets[:-1][full]), (last, offsets[1:][full] - 1)):
        edge[at] = inside[at]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    powers = np.cumprod(np.full(len(data), _BASE, np.uint64))
    sums = np.concatenate(([np.uint64(0)], np.cumsum(_BYTE[data] * powers)))
    inverse = np.cumprod(np.full(len(data), _INVERSE, np.uint64))
    hashes = _mixed((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))
    for i in np.flatnonzero(end - start >= LONG_WORD):
        hashes[i] = int.from_bytes(hashlib.blake2b(data[start[i] : end[i]], digest_size=8).digest())
    return Words(hashes, np.searchsorted(offsets, start, "right") - 1, start, end)


def hash_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of all texts in order; ``text`` holds 0 for those of the first."""
    parts, at = [], 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BATCH_BYTES, "right")) - 1)
        words = _hashed(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        parts.append(Words(words.hashes, words.text + at, words.start + offsets[at], words.end + offsets[at]))
        at = to
    if not parts:
        return Words(np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3)))
    return Words(*(np.concatenate([getattr(p, k) for p in parts]) for k in ("hashes", "text", "start", "end")))


def windows(words: Words, size: int, multiplier: np.uint64) -> np.ndarray:
    """A hash of each run of ``size`` words, by its first word.  Runs that reach
    into the next text are included; see ``whole``."""
    n = max(0, len(words.hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for j in range(size):
        out *= multiplier
        out += words.hashes[j : n + j]
    return _mixed(out)


def whole(words: Words, size: int) -> np.ndarray:
    """Whether the run of ``size`` words from each word stays in one text."""
    n = max(0, len(words.hashes) - size + 1)
    return words.text[:n] == words.text[size - 1 : size - 1 + n]
