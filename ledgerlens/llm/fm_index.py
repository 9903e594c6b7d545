"""A full-text index over sequences of numbers: finds all places of many phrases at once.

The index holds the Burrows-Wheeler transform of the sequence in a wavelet matrix, one row of
bits for each binary digit of the numbers, and every eighth position of each run. Phrases are searched
backwards, all of them in step, with one rank lookup per digit.
"""

from __future__ import annotations

import numpy as np

SAMPLED = 8


class Bits:
    """A row of bits that counts its ones up to any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.frombuffer(packed.tobytes().ljust((len(bits) // 64 + 1) * 8, b"\0"), dtype=np.uint64)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))
        self.zeros = len(bits) - int(self.before[-1])

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)

    def ones(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)

    def follow(self, at: np.ndarray, bit: np.ndarray) -> np.ndarray:
        """Where the places go when the zeros are put before the ones."""
        ones = self.ones(at)
        return np.where(bit, self.zeros + ones, at - ones)


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in order; zeros end a run, and count as different from each other."""
    n, ends = len(symbols), np.flatnonzero(symbols == 0)
    rank = symbols.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    step = 1
    while True:
        order = np.argsort(rank, kind="stable")
        new = np.empty(n, dtype=np.int64)
        new[order] = np.cumsum(np.diff(rank[order], prepend=-1) > 0) - 1
        if not n or new[order[-1]] == n - 1:
            return order
        rank = new * (n + 1)
        rank[:-step] += new[step:] + 1
        step *= 2


class FMIndex:
    """Index over ``symbols``: whole numbers, where a 0 ends each run and the sequence. No phrase holds a 0."""

    def __init__(self, symbols: np.ndarray):
        order = suffix_order(symbols)
        last = symbols[order - 1]
        counts = np.bincount(symbols, minlength=1)
        self.first = np.concatenate(([0], np.cumsum(counts)))
        self.digits, self.rows = max(int(symbols.max(initial=0)).bit_length(), 1), []
        for digit in reversed(range(self.digits)):
            bits = (last >> digit & 1).astype(bool)
            self.rows.append(Bits(bits))
            last = np.concatenate((last[~bits], last[bits]))
        starts = np.flatnonzero(np.concatenate(([True], symbols[:-1] == 0)))[:len(symbols)]
        within = np.arange(len(symbols)) - np.repeat(starts, np.diff(np.append(starts, len(symbols))))
        sampled = (within % SAMPLED == 0)[order]  # a run's start is one, so no way leads beyond it
        self.sampled, self.positions = Bits(sampled), order[sampled]

    def _rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before a place."""
        start = np.zeros_like(at)
        for digit, row in zip(reversed(range(self.digits)), self.rows):
            bit = (symbol >> digit & 1).astype(bool)
            start, at = row.follow(start, bit), row.follow(at, bit)
        return at - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of suffixes that begin with each phrase; ``phrases`` has one a row, filled up at its end."""
        low, high = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), self.first[-1])
        for column in reversed(range(phrases.shape[1])):
            active = np.flatnonzero((column < lengths) & (low < high))
            symbol = phrases[active, column]
            known = symbol < len(self.first) - 1
            high[active[~known]] = low[active[~known]]
            active, symbol = active[known], symbol[known]
            low[active], high[active] = (self.first[symbol] + self._rank(symbol, x[active]) for x in (low, high))
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where in the sequence suffixes start, found by walking back to a sampled position."""
        rows, steps = rows.copy(), np.zeros(len(rows), dtype=np.int64)
        open_ = np.flatnonzero(~self.sampled.get(rows))
        while len(open_):
            at, start, symbol = rows[open_], np.zeros(len(open_), dtype=np.int64), np.zeros(len(open_), dtype=np.int64)
            for row in self.rows:
                bit = row.get(at)
                symbol = symbol << 1 | bit
                start, at = row.follow(start, bit), row.follow(at, bit)
            rows[open_] = self.first[symbol] + at - start
            steps[open_] += 1
            open_ = open_[~self.sampled.get(rows[open_])]
        return self.positions[self.sampled.ones(rows)] + steps
