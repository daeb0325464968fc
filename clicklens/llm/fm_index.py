"""A compressed full-text index (FM-index) over a sequence of integer symbols.

The index is the Burrows-Wheeler transform of the text in a wavelet matrix: one
bit per symbol and level, and a count for every 64 bits. Backward search narrows
the interval of suffixes that begin with a pattern by one symbol at a time. Many
patterns are searched at once, each step a few array operations.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts how often a symbol occurs before a position."""

    def __init__(self, symbols: np.ndarray, kinds: int):
        self.levels = []
        for level in range(max(1, int(kinds - 1).bit_length()) - 1, -1, -1):
            bits = (symbols >> level) & 1
            padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
            padded[: len(bits)] = bits
            words = np.packbits(padded, bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]]).astype(np.int32)
            zeros = len(bits) - int(bits.sum())
            self.levels.append((level, words, before, zeros))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])
        self.start = self._follow(np.arange(kinds), np.zeros(kinds, np.int64))

    def _follow(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, words, before, zeros in self.levels:
            word, bit = at >> 6, (at & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            at = np.where((symbol >> level) & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Occurrences of each ``symbol`` before its position ``at``."""
        return self._follow(symbol, at) - self.start[symbol]


def sorted_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of their first ``depth`` symbols or more.

    Each round sorts by twice as many symbols, from the ranks of the last one.
    """
    n = len(symbols)
    rank, reach = symbols.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while reach < depth:
        key = rank * (n + 1)
        key[: n - reach] += rank[reach:] + 1
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
        reach *= 2
        if rank[order[-1]] == n - 1:
            break
    return order


class FMIndex:
    """Searches patterns of up to ``depth`` symbols; symbols are 0 to ``kinds`` - 1."""

    def __init__(self, symbols: np.ndarray, kinds: int, depth: int):
        self.size = len(symbols)
        counts = np.bincount(symbols, minlength=kinds)
        self.smaller = np.cumsum(counts) - counts
        # The last symbol stands before the first suffix, as if the text were a ring.
        self.ranks = WaveletMatrix(symbols[sorted_suffixes(symbols, depth) - 1], kinds)

    def matched(self, text: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
        """How many symbols before each end occur at least twice in the index.

        Counting stops at ``length``.
        """
        found = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), self.size)
        for step in range(1, length + 1):
            symbol = text[ends[active] - step]
            low = self.smaller[symbol] + self.ranks.rank(symbol, low)
            high = self.smaller[symbol] + self.ranks.rank(symbol, high)
            twice = high - low >= 2
            active, low, high = active[twice], low[twice], high[twice]
            if not len(active):
                break
            found[active] = step
        return found
