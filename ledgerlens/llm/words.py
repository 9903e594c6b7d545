"""Word positions and hashes of Arrow text columns, computed a whole batch at a time.

The functions work on the UTF-8 bytes of a column. A word's hash depends only on its
bytes, so equal words have equal hashes in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * U64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class Powers:
    """Powers of an odd number modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.empty(0, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            self.up, self.down = _powers(self.base, size), _powers(self.inverse, size)
        return self.up, self.down


BYTES, WORDS = Powers(0xD6E8FEB86659FD93), Powers(0xA0761D6478BD642F)


class Sums:
    """Hashes of any run of a sequence of hashes, each found with one subtraction."""

    def __init__(self, values: np.ndarray, powers: Powers):
        up, self.down = powers.upto(len(values) + 1)
        self.total = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * up[:len(values)], out=self.total[1:])

    def run(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.total[end] - self.total[start]) * self.down[start]


class Words(NamedTuple):
    """Words in order: row of the text, first byte and end byte in ``data``, hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def parts(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Slices of about ``most_bytes`` (one text at least) with their first row; nulls become ''."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, side="right")) - 1)
        yield row, texts.slice(row, end - row)
        row = end


def find_words(texts: pa.Array) -> Words:
    """All words of a slice given by ``parts``."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[first:last]
    offsets = offsets - first
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside)) & ~edge
    after = np.concatenate((inside, [False])) & ~edge
    start = np.flatnonzero(inside & ~before[:-1])
    end = np.flatnonzero(inside & ~after[1:]) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    hashes = mix(Sums(_BYTE[data], BYTES).run(start, end))
    return Words(row, start, end, hashes, data, offsets)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of ``size`` words; a shorter text is one run of all its words."""
    n = len(words.row)
    if not n:
        return words.row, words.hash
    count = np.bincount(words.row, minlength=int(words.row[-1]) + 1)
    first = np.cumsum(count) - count
    left = (first + count)[words.row] - np.arange(n)
    start = np.flatnonzero((left >= size) | (np.arange(n) == first[words.row]))
    row = words.row[start]
    return row, mix(Sums(words.hash, WORDS).run(start, start + np.minimum(left[start], size)))
