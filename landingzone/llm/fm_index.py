"""A compressed full-text index over a sequence of small integers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Places of ``text`` in the order of the suffixes that begin there, by doubling the compared length."""
    n, span = len(text), 1
    rank = text.astype(np.int64)
    while True:
        later = np.zeros(n, np.int64)
        later[: max(0, n - span)] = rank[span:] + 1
        key = rank * (int(rank.max(initial=0)) + 2) + later
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate(([0], key[1:] != key[:-1])))
        span *= 2
        if span >= n or int(rank[order[-1]]) == n - 1:
            return order


class FMIndex:
    """Index of ``text``, whose symbols are 1 and above; 0 is kept for its end."""

    def __init__(self, text: np.ndarray) -> None:
        text = np.concatenate((text, [0])).astype(np.int64)
        order = suffix_order(text)
        self.last = text[order - 1]
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self.bits = max(1, int(text.max()).bit_length())
        self.levels = []
        symbols = self.last
        for level in reversed(range(self.bits)):
            bit = (symbols >> level) & 1
            self.levels.append((level, int(len(bit) - bit.sum()), np.concatenate(([0], np.cumsum(bit)))))
            symbols = np.concatenate((symbols[bit == 0], symbols[bit == 1]))
        sampled = order % SAMPLE_EVERY == 0
        self.sampled, self.sample_rank, self.samples = sampled, np.cumsum(sampled) - 1, order[sampled]

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transformed text before ``end``, through the levels of a wavelet tree."""
        begin = np.zeros_like(end)
        for level, zeros, ones in self.levels:
            one = (symbol >> level) & 1 == 1
            begin = np.where(one, zeros + ones[begin], begin - ones[begin])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - begin

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of index rows for each pattern. Patterns are rows of symbols, filled up with 0 on the left."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.last), np.int64)
        for symbol in patterns.T[::-1]:
            known = (symbol > 0) & (high > low)
            c = np.where(symbol < len(self.before) - 1, symbol, 0)[known]
            missing = symbol[known] >= len(self.before) - 1
            low[known] = self.before[c] + self.rank(c, low[known])
            high[known] = np.where(missing, low[known], self.before[c] + self.rank(c, high[known]))
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where in the text the suffixes of index rows begin: step back to the next sampled place."""
        at, steps, open_ = rows.copy(), np.zeros(len(rows), np.int64), ~self.sampled[rows]
        while open_.any():
            row = at[open_]
            symbol = self.last[row]
            at[open_] = self.before[symbol] + self.rank(symbol, row)
            steps[open_] += 1
            open_ = ~self.sampled[at]
        return self.samples[self.sample_rank[at]] + steps
