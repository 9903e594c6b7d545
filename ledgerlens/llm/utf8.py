"""Code points and bytes of Arrow text columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLOCK = 1 << 16


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large-string column without nulls, and where each text starts and the last ends."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[int(offsets[0]):int(offsets[-1])]
    return data, offsets - offsets[0]


def texts_of(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The column whose texts lie between the offsets."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets, dtype=np.int64)), pa.py_buffer(data)]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, buffers[1], buffers[2])


class CodePoints:
    """Finds code points in UTF-8 data by counts per block: about a byte of memory for each byte of text."""

    def __init__(self, data: np.ndarray):
        self.opens = (data & 0xC0) != 0x80
        counts = [np.count_nonzero(self.opens[at:at + BLOCK]) for at in range(0, len(data), BLOCK)]
        self.before = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))

    def _by_block(self, wanted: np.ndarray, block: np.ndarray, find) -> np.ndarray:
        out = np.empty(len(wanted), dtype=np.int64)
        order = np.argsort(block, kind="stable")
        blocks, first = np.unique(block[order], return_index=True)
        for number, rows in zip(blocks.tolist(), np.split(order, first[1:])):
            out[rows] = find(number, self.opens[number * BLOCK:(number + 1) * BLOCK], wanted[rows])
        return out

    def number(self, byte: np.ndarray) -> np.ndarray:
        """How many code points start before each byte."""
        def find(block, opens, byte):
            counts = np.concatenate(([0], np.cumsum(opens)))
            return self.before[block] + counts[byte - block * BLOCK]

        return self._by_block(byte, byte // BLOCK, find)

    def byte(self, number: np.ndarray) -> np.ndarray:
        """Where each code point starts; for the number of all, the end of the data."""
        def find(block, opens, number):
            places = np.append(np.flatnonzero(opens), len(opens))
            return block * BLOCK + places[number - self.before[block]]

        block = np.searchsorted(self.before[1:-1], number, side="right")
        return self._by_block(number, block, find)
