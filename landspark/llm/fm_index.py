"""An FM-index over a text of word numbers: suffix sort, wavelet matrix, backward search, sampled positions."""

from __future__ import annotations

import numpy as np


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` in lexical order, by doubling the compared length."""
    n = len(text)
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    width = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: max(0, n - width)] = rank[width:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        step = np.r_[0, np.diff(key[order]) != 0]
        rank[order] = np.cumsum(step)
        width *= 2
        if rank[order[-1]] == n - 1 or width >= 2 * n:
            return order


class FMIndex:
    """Find phrases of positive numbers in a text of numbers from 1 to ``top``; 0 separates passages."""

    def __init__(self, text: np.ndarray, top: int, sample: int = 8):
        text, top = np.append(text + 1, 0), top + 1  # 0 marks the end, so that the text is not read as a ring
        suffixes = sort_suffixes(text)
        self.last = text[suffixes - 1]
        counts = np.bincount(text, minlength=top + 1)
        self.first_row = np.cumsum(counts) - counts
        self.levels = []
        column, symbols = self.last, np.arange(top + 1)
        base = np.zeros(top + 1, np.int64)
        for bit in reversed(range(int(top).bit_length())):
            ones = column >> bit & 1
            zeros_before = np.r_[0, np.cumsum(1 - ones)].astype(np.int32)
            self.levels.append((bit, zeros_before))
            base = self._step(base, symbols, bit, zeros_before)
            column = np.concatenate([column[ones == 0], column[ones == 1]])
        self.base = base
        self.sampled = suffixes % sample == 0
        self.sample_number = np.cumsum(self.sampled) - 1
        self.samples = suffixes[self.sampled]
        self.length = len(text)

    @staticmethod
    def _step(rows, symbols, bit, zeros_before):
        zeros = zeros_before[rows]
        return np.where(symbols >> bit & 1, zeros_before[-1] + rows - zeros, zeros)

    def rows_before(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The row of the first suffix that starts with the symbol, plus its count in the last column above ``rows``."""
        at = rows
        for bit, zeros_before in self.levels:
            at = self._step(at, symbols, bit, zeros_before)
        return self.first_row[symbols] + at - self.base[symbols]

    def search(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffix rows that start with each phrase ``words[start:start + length]``."""
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), self.length)
        open_ = np.arange(len(starts))
        for back in range(1, int(lengths.max(initial=0)) + 1):
            open_ = open_[(lengths[open_] >= back) & (low[open_] < high[open_])]
            symbols = words[starts[open_] + lengths[open_] - back] + 1
            low[open_] = self.rows_before(symbols, low[open_])
            high[open_] = self.rows_before(symbols, high[open_])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: step back through the text until a sampled row."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        open_ = np.flatnonzero(~self.sampled[rows])
        while len(open_):
            rows[open_] = self.rows_before(self.last[rows[open_]], rows[open_])
            steps[open_] += 1
            open_ = open_[~self.sampled[rows[open_]]]
        return self.samples[self.sample_number[rows]] + steps
