"""A compressed full-text index of number sequences: Burrows-Wheeler transform, wavelet tree and backward search.

The index holds a concatenation of sequences over an alphabet of word numbers.
Its wavelet tree keeps one bit per symbol and level with counts per block of 64
bits, so a rank is one lookup and one population count. Backward search runs for
many patterns at once.
"""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in the order of their suffixes' first ``depth`` (or more) symbols."""
    rank, step = text.astype(np.int64), 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-step or None] = rank[step:] + 1 if step < len(rank) else after[:-step or None]
        both = rank * (int(after.max(initial=0)) + 1) + after if step > 1 or len(rank) else rank
        order = np.argsort(both, kind="stable")
        new = np.ones(len(rank), np.int64)
        new[1:] = both[order][1:] != both[order][:-1]
        rank[order] = np.cumsum(new) - 1
        step *= 2
        if step >= depth or len(rank) == 0 or rank.max() == len(rank) - 1:
            return order


class _Bits:
    """A bit vector with the number of ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words)[:-1], dtype=np.int64)).astype(np.uint32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FMIndex:
    """Finds patterns in a text of symbols below ``symbols`` that ends with 0, a symbol no pattern has.

    Patterns of up to ``depth`` symbols are told apart.
    """

    def __init__(self, text: np.ndarray, symbols: int, depth: int):
        order = suffix_order(text, depth)
        last = text[order - 1]
        self.size = len(text)
        self.first = np.append(0, np.cumsum(np.bincount(text, minlength=symbols)))
        self.levels: list[tuple[int, _Bits, int]] = []
        for bit in reversed(range(max(1, int(symbols - 1).bit_length()))):
            ones = (last >> bit & 1).astype(np.uint8)
            zeros = len(last) - int(ones.sum())
            self.levels.append((bit, _Bits(ones), zeros))
            last = np.concatenate([last[ones == 0], last[ones == 1]])

    def _rank(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of each symbol before two positions of the transform."""
        start = np.zeros(len(symbol), np.int64)
        for bit, bits, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            at = [bits.ones(x).astype(np.int64) for x in (start, low, high)]
            start, low, high = (np.where(one, zeros + ones, x - ones) for x, ones in zip((start, low, high), at, strict=True))
        return low - start, high - start

    def step(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of patterns led by one more symbol."""
        a, b = self._rank(symbol, low, high)
        return self.first[symbol] + a, self.first[symbol] + b
