"""A compressed full-text index over numbers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class FMIndex:
    """Finds patterns of at most `depth` symbols in a text by backward search over a wavelet matrix.

    `suffixes` has the text positions in the order of the `depth` symbols from each on; equal ones stay in text
    order, so that the first position of an interval is the first occurrence.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.suffixes = _order(text, depth)
        self.size = len(text)
        last = text[self.suffixes - 1]
        self.levels = max(1, int(text.max()).bit_length())
        self.words, self.before, self.zeros = [], [], []
        for level in reversed(range(self.levels)):
            bit = (last >> level & 1).astype(bool)
            packed = np.zeros(len(bit) // 64 + 1, dtype=np.uint64)
            packed.view(np.uint8)[: (len(bit) + 7) // 8] = np.packbits(bit, bitorder="little")
            self.words.append(packed)
            self.before.append(np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]]))
            self.zeros.append(len(bit) - int(bit.sum()))
            last = np.concatenate([last[~bit], last[bit]])
        symbols = np.arange(int(text.max()) + 1)
        count = np.bincount(text)
        self.shift = np.cumsum(count) - count - self._down(symbols, np.zeros(len(symbols), dtype=np.int64))

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the position `at` of the last column ends up below all levels if it follows the bits of `symbol`."""
        for i, level in enumerate(reversed(range(self.levels))):
            word = at >> 6
            ones = self.before[i][word] + np.bitwise_count(self.words[i][word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where(symbol >> level & 1, self.zeros[i] + ones, at - ones)
        return at

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of `patterns`, all of which occur, the interval of `suffixes` that begin with it.

        Once one suffix is left for a pattern, the search for it ends: then only the interval's length is right.
        """
        low, high = np.zeros(len(patterns), dtype=np.int64), np.full(len(patterns), self.size, dtype=np.int64)
        open_ = np.arange(len(patterns))
        for column in range(patterns.shape[1])[::-1]:
            symbol = patterns[open_, column]
            low[open_], high[open_] = (self.shift[symbol] + self._down(symbol, at[open_]) for at in (low, high))
            open_ = open_[high[open_] - low[open_] > 1]
        return low, high


def _order(text: np.ndarray, depth: int) -> np.ndarray:
    """Text positions in the order of the `depth` symbols from each on, the text being read in a circle."""
    power, size, rank, width = text.astype(np.int64), 1, None, 0
    while size <= depth:
        if depth & size:
            rank = power if rank is None else _ranks(rank, np.roll(power, -width))
            width += size
        if size * 2 <= depth:
            power = _ranks(power, np.roll(power, -size))
        size *= 2
    return np.argsort(rank, kind="stable")


def _ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.unique(first * (second.max() + 1) + second, return_inverse=True)[1]
