"""FM-index over a sequence of words: a Burrows-Wheeler transform in a wavelet matrix, searched backwards.

All queries are searched at once: a step extends every one that still has matches by one word.
"""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of their first ``depth`` symbols (at least); ties stay as they are."""
    rank, step = text.astype(np.int64), 1
    while True:
        order = np.argsort(rank, kind="stable")
        if step >= depth:
            return order
        following = np.zeros(len(text), np.int64)
        following[:-step] = rank[step:] + 1
        pair = rank * (int(rank.max(initial=0)) + 2) + following
        rank = np.unique(pair, return_inverse=True)[1]
        step *= 2


class WaveletMatrix:
    """Counts of a symbol in any prefix, with one packed bit per symbol and level."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for shift in reversed(range(max(1, int(largest).bit_length()))):
            bits = (symbols >> shift) & 1
            padded = np.zeros(len(bits) // 64 * 64 + 64, np.uint8)
            padded[: len(bits)] = bits
            words = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.r_[0, np.cumsum(np.bitwise_count(words), dtype=np.int64)]
            self.levels.append((shift, words, before, len(bits) - int(bits.sum())))
            symbols = np.r_[symbols[bits == 0], symbols[bits == 1]]

    def rank(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each symbol occurs before ``low`` and before ``high``."""
        start = np.zeros(len(symbols), np.int64)
        for shift, words, before, zeros in self.levels:
            one = ((symbols >> shift) & 1).astype(bool)
            start, low, high = (self._down(at, one, words, before, zeros) for at in (start, low, high))
        return low - start, high - start

    @staticmethod
    def _down(at: np.ndarray, one: np.ndarray, words: np.ndarray, before: np.ndarray, zeros: int) -> np.ndarray:
        word = at >> 6
        rest = words[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        ones = before[word] + np.bitwise_count(rest)
        return np.where(one, zeros + ones, at - ones)


class FMIndex:
    """Index of ``text`` (small non-negative integers) for queries of up to ``depth`` symbols."""

    def __init__(self, text: np.ndarray, depth: int):
        order = suffix_order(text, depth)
        largest = int(text.max(initial=0))
        self.first = np.r_[0, np.cumsum(np.bincount(text, minlength=largest + 1))]
        self.matrix = WaveletMatrix(text[order - 1], largest)
        self.size = len(text)

    def repeated(self, text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        """Which of the passages ``text[start : start + length]`` occur at least twice in the index."""
        alive = np.arange(len(starts))
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), self.size, np.int64)
        for back in reversed(range(length)):
            symbols = text[starts[alive] + back]
            low, high = self.matrix.rank(symbols, low, high)
            low, high = low + self.first[symbols], high + self.first[symbols]
            more = high - low > 1
            alive, low, high = alive[more], low[more], high[more]
        result = np.zeros(len(starts), bool)
        result[alive] = True
        return result
