"""A full-text index over number sequences that counts and locates many patterns at once.

The text is kept as its Burrows-Wheeler transform in a wavelet tree, which counts any
symbol before any position. Searching a pattern backwards narrows a range of suffixes by
one such count a symbol; where suffixes start is stored for every few positions, and
stepping back through the text finds the others.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of every suffix in ascending order, by doubling the length compared."""
    n = len(text)
    rank = np.unique(text, return_inverse=True)[1].ravel().astype(np.int64)
    length = 1
    while True:
        following = np.zeros(n, np.int64)
        following[: n - length] = rank[length:] + 1
        key = rank * (n + 1) + following
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate(([0], ordered[1:] != ordered[:-1])))
        length *= 2
        if length >= n or rank[order[-1]] == n - 1:
            return order


class WaveletTree:
    """Counts of symbols in prefixes of a sequence, one level for each bit of a symbol."""

    def __init__(self, symbols: np.ndarray, n_bits: int):
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for shift in range(n_bits - 1, -1, -1):
            ones = (symbols >> shift) & 1
            ones_before = np.concatenate(([0], np.cumsum(ones)))
            zeros = len(symbols) - int(ones_before[-1])
            self.levels.append((shift, ones_before, zeros))
            symbols = np.concatenate((symbols[ones == 0], symbols[ones == 1]))

    def count(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol stands before the position ``end``."""
        start = np.zeros_like(end)
        for shift, ones_before, zeros in self.levels:
            one = ((symbol >> shift) & 1).astype(bool)
            start = np.where(one, zeros + ones_before[start], start - ones_before[start])
            end = np.where(one, zeros + ones_before[end], end - ones_before[end])
        return end - start


class FMIndex:
    """Index of a sequence of symbols from 1 up; patterns may hold any of them."""

    def __init__(self, text: np.ndarray, sample_every: int = 8):
        text = np.append(text, 0).astype(np.int64)
        order = suffix_array(text)
        self.last = text[order - 1]
        n_symbols = int(text.max()) + 1
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=n_symbols))))
        self.tree = WaveletTree(self.last, max(1, n_symbols.bit_length()))
        self.sampled = np.where(order % sample_every == 0, order, -1)

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that start with each pattern. ``patterns`` has a row for
        each, filled from the right."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.last), np.int64)
        n_symbols = len(self.smaller) - 1
        for step in range(1, patterns.shape[1] + 1):
            symbol = patterns[:, -step]
            live = np.flatnonzero((step <= lengths) & (low < high))
            if not len(live):
                break
            known = symbol[live] < n_symbols
            high[live[~known]] = low[live[~known]]
            live = live[known]
            symbol = symbol[live]
            low[live] = self.smaller[symbol] + self.tree.count(symbol, low[live])
            high[live] = self.smaller[symbol] + self.tree.count(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Position in the text of each suffix, given by its place in the order."""
        found, steps = self.sampled[rows].copy(), 0
        rows = rows.copy()
        while len(open_rows := np.flatnonzero(found < 0)):
            steps += 1
            symbol = self.last[rows[open_rows]]
            rows[open_rows] = self.smaller[symbol] + self.tree.count(symbol, rows[open_rows])
            at = self.sampled[rows[open_rows]]
            found[open_rows] = np.where(at >= 0, at + steps, -1)
        return found
