"""An FM-index over integer symbols: batched phrase search and location in NumPy.

The index holds the Burrows-Wheeler transform of the symbols in a wavelet matrix
and every ``SAMPLE``-th suffix position. All phrases of one length are searched
together, last symbol first.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def suffix_array(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling.

    ``symbols`` are at least 0. The first sort compares as many symbols as fit one
    integer. With ``depth``, suffixes that agree on at least that many symbols may
    come in any order.
    """
    n = len(symbols)
    bits = int(symbols.max(initial=0) + 1).bit_length()
    width = min(max(62 // bits, 1), max(n, 1))
    padded = np.concatenate((symbols.astype(np.int64) + 1, np.zeros(width, np.int64)))
    key = np.zeros(n, np.int64)
    for i in range(width):
        key = (key << bits) | padded[i:i + n]
    while True:
        order = np.argsort(key)
        key = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate(([False], key[1:] != key[:-1])))
        if n < 2 or rank[order[-1]] == n - 1 or (depth is not None and width >= depth):
            return order
        key = rank * (n + 1)
        key[:max(n - width, 0)] += rank[width:] + 1
        width *= 2


class FMIndex:
    """Index of ``symbols`` (integers from 1 to ``largest``)."""

    def __init__(self, symbols: np.ndarray, largest: int):
        text = np.append(symbols, 0).astype(np.int64)
        suffixes = suffix_array(text)
        column = text[suffixes - 1]
        self.size = len(text)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=largest + 1))))
        self.sampled = np.where(suffixes % SAMPLE == 0, suffixes, -1)
        self.levels = []
        for shift in range(int(largest).bit_length() - 1, -1, -1):
            bit = (column >> shift) & 1
            ones = np.concatenate(([0], np.cumsum(bit)))
            self.levels.append((shift, ones, self.size - int(ones[-1])))
            column = np.concatenate((column[bit == 0], column[bit == 1]))

    def _rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs among the first ``end`` entries of the transform."""
        begin = np.zeros_like(end)
        for shift, ones, zeros in self.levels:
            bit = (symbol >> shift) & 1
            begin = np.where(bit == 1, zeros + ones[begin], begin - ones[begin])
            end = np.where(bit == 1, zeros + ones[end], end - ones[end])
        return end - begin

    def _step_back(self, at: np.ndarray) -> np.ndarray:
        """Rows of the suffixes that start one symbol earlier."""
        symbol, begin, end = np.zeros_like(at), np.zeros_like(at), at
        for shift, ones, zeros in self.levels:
            bit = ones[end + 1] - ones[end]
            symbol |= bit << shift
            begin = np.where(bit == 1, zeros + ones[begin], begin - ones[begin])
            end = np.where(bit == 1, zeros + ones[end], end - ones[end])
        return self.first[symbol] + end - begin

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of every phrase (a row of equally many symbols): phrase index and position."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for column in phrases.T[::-1]:
            symbol = column[which].astype(np.int64)
            low = self.first[symbol] + self._rank(symbol, low)
            high = self.first[symbol] + self._rank(symbol, high)
            left = low < high
            which, low, high = which[left], low[left], high[left]
        count = high - low
        phrase = np.repeat(which, count)
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - low, count)
        position, walked = self.sampled[at], np.zeros_like(at)
        while (open_ := np.flatnonzero(position < 0)).size:
            at[open_] = self._step_back(at[open_])
            walked[open_] += 1
            position[open_] = np.where(self.sampled[at[open_]] < 0, -1, self.sampled[at[open_]] + walked[open_])
        return phrase, position
