"""Hashing the words of whole texts with numpy, over their UTF-8 bytes.

A text becomes one 64-bit number per word. A word's number depends on its bytes alone, so equal words
agree in every task and every run. Texts are hashed piece by piece, each piece ending between two
words, so the working memory stays small for texts of any length.
"""

from __future__ import annotations

import numpy as np

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
PIECE_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15 | 1
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers evenly (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class WordHasher:
    """Splits texts at ``separators`` (single ASCII bytes), folds A-Z to a-z and hashes the words."""

    def __init__(self, separators: bytes = WHITE_SPACE) -> None:
        self._fold = np.arange(256, dtype=np.uint8)
        self._fold[65:91] += 32
        self._in_word = np.ones(256, bool)
        self._in_word[list(separators)] = False
        self._grow(PIECE_BYTES)

    def _grow(self, count: int) -> None:
        self._up = _powers(_BASE, count + 1)
        self._down = _powers(pow(_BASE, -1, 1 << 64), count + 1)

    def __call__(self, text: str | bytes | None) -> np.ndarray:
        """One number per word of ``text``, in order; no words give an empty array."""
        if not text:
            return np.empty(0, np.uint64)
        data = np.frombuffer(text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text, np.uint8)
        if len(data) <= PIECE_BYTES:
            return self._piece(data)
        found, start = [], 0
        while start < len(data):
            end = self._cut(data, start + PIECE_BYTES)
            found.append(self._piece(data[start:end]))
            start = end
        return np.concatenate(found)

    def _cut(self, data: np.ndarray, end: int) -> int:
        """The first place at or after ``end`` that is not inside a word."""
        while end < len(data):
            gaps = np.flatnonzero(~self._in_word[data[end:end + PIECE_BYTES]])
            if len(gaps):
                return end + int(gaps[0])
            end += PIECE_BYTES
        return len(data)

    def _piece(self, data: np.ndarray) -> np.ndarray:
        if len(data) >= len(self._up):
            self._grow(len(data))
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = self._in_word[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((self._fold[data].astype(np.uint64) + np.uint64(1)) * self._up[:len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self._down[starts])


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """The distinct runs of ``size`` words, sorted, one number each.

    A text of fewer words has one shingle, its whole word sequence; a text without words has none.
    """
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    runs = np.full(count, size, np.uint64)
    for k in range(size):
        runs = runs * _GOLDEN + words[k:k + count]
    runs = np.sort(mix(runs))
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]
