"""Rearranging texts so that a model learns to fill in their middle.

A text is cut at two places into prefix, middle and suffix, and the middle moves to the end.
Whole batches are rearranged at once: all bytes of a part of a text move by the same distance,
so a difference array at the cuts and its running sum give every byte its way. Texts
are rebuilt by walking the same ways back.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.utf8 import BLOCK, CodePoints, bytes_of, texts_of
from ledgerlens.llm.words import parts

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)
HAS_MARK = "<[PSM]>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


def draws(id_col: str, seed: int, n: int = 4) -> list[Column]:
    """``n`` numbers below 2**32 that depend on the seed and the id only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(n)]


class Ways(NamedTuple):
    """Where bytes go: from byte ``at`` on, each moves ``more`` bytes further than the one before ``at``."""

    at: np.ndarray
    more: np.ndarray

    def blocks(self, size: int) -> Iterator[tuple[slice, np.ndarray]]:
        """The new places of the bytes, a block at a time."""
        moved = 0
        for start in range(0, size, BLOCK):
            end = min(start + BLOCK, size)
            low, high = np.searchsorted(self.at, (start, end))
            shift = np.zeros(end - start, dtype=np.int64)
            np.add.at(shift, self.at[low:high] - start, self.more[low:high])
            shift[0] += moved
            np.cumsum(shift, out=shift)
            moved = shift[-1]
            yield slice(start, end), np.arange(start, end) + shift


def _ways(sizes: np.ndarray, forms: np.ndarray) -> tuple[Ways, np.ndarray]:
    """The ways of all bytes and where the outputs start, from each text's bytes in prefix, middle and suffix."""
    prefix, middle, suffix = sizes.T
    cut, suffix_first = forms != PLAIN, forms == SUFFIX_FIRST
    first = np.cumsum(sizes.sum(axis=1)) - sizes.sum(axis=1)
    new = np.cumsum(np.concatenate(([0], sizes.sum(axis=1) + 3 * MARK * cut)))
    places = np.stack([np.where(suffix_first, suffix + 2 * MARK, MARK * cut), prefix + suffix + 3 * MARK * cut,
                       np.where(suffix_first, MARK, prefix + 2 * MARK * cut)], axis=1) + new[:-1, None]
    starts = first[:, None] + np.stack([np.zeros_like(prefix), prefix, prefix + middle], axis=1)
    places[~cut] = (new[:-1] - first)[~cut, None] + starts[~cut]
    shift = (places - starts).reshape(-1)
    return Ways(starts.reshape(-1), np.diff(shift, prepend=0)), new


def rearranged(texts: pa.Array, forms: np.ndarray, cuts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The texts with their middles last, and the number of code points in prefix and middle.

    ``cuts`` has two numbers for each text; each cuts after itself modulo the text's length plus one.
    """
    data, offsets = bytes_of(texts)
    points = CodePoints(data)
    chars = points.number(offsets)
    where = np.sort(cuts % (np.diff(chars) + 1)[:, None], axis=1)
    bounds = points.byte((chars[:-1, None] + where).reshape(-1)).reshape(-1, 2)
    bounds[forms == PLAIN] = offsets[:-1][forms == PLAIN, None]
    sizes = np.diff(np.column_stack((offsets[:-1], bounds, offsets[1:])), axis=1)
    ways, new = _ways(sizes, forms)
    out = np.empty(new[-1], dtype=np.uint8)
    for part, places in ways.blocks(len(data)):
        out[places] = data[part]
    start, prefix, suffix = new[:-1], sizes[:, 0], sizes[:, 2]
    for form, marks in ((PREFIX_FIRST, ((PREFIX, 0), (SUFFIX, prefix + MARK), (MIDDLE, prefix + suffix + 2 * MARK))),
                        (SUFFIX_FIRST, ((SUFFIX, 0), (PREFIX, suffix + MARK), (MIDDLE, prefix + suffix + 2 * MARK)))):
        for mark, place in marks:
            out[(start + place)[forms == form, None] + np.arange(MARK)] = np.frombuffer(mark, dtype=np.uint8)
    return texts_of(out, new), np.diff(where, axis=1, prepend=0)


def rebuilt(texts: pa.Array, forms: np.ndarray) -> pa.Array:
    """The original texts, from what ``rearranged`` made of them."""
    data, offsets = bytes_of(texts)
    opens = np.flatnonzero(data[:-2] == PREFIX[0]) if len(data) > 2 else np.empty(0, dtype=np.int64)
    opens = opens[(data[opens + 2] == PREFIX[2]) & np.isin(data[opens + 1], [mark[1] for mark in (PREFIX, SUFFIX, MIDDLE)])]
    row = np.searchsorted(offsets, opens, side="right") - 1
    cut = forms != PLAIN
    marks = opens[cut[row] & (opens + MARK <= offsets[row + 1])].reshape(-1, 3)
    sizes = np.zeros((len(texts), 3), dtype=np.int64)
    sizes[~cut, 2] = np.diff(offsets)[~cut]
    sizes[cut] = np.diff(np.column_stack((marks, offsets[1:][cut])), axis=1) - MARK
    sizes[cut] = np.where((forms == SUFFIX_FIRST)[cut, None], sizes[cut][:, [1, 2, 0]], sizes[cut][:, [0, 2, 1]])
    ways, _ = _ways(sizes, forms)
    out = np.empty(sizes.sum(), dtype=np.uint8)
    for part, places in ways.blocks(len(out)):
        out[part] = data[places]
    return texts_of(out, np.concatenate(([0], np.cumsum(sizes.sum(axis=1)))))


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Move the middles of texts to their ends; one row per input row.

    Returns ``id_col``, ``form``, ``prefix_chars``, ``middle_chars`` (code points) and ``output``. ``form`` is

    - ``plain``: the text as it is, for ``plain_percent`` of the texts, empty and null ones (which become
      empty) and those that hold a marker; both lengths are null
    - ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
    - ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle, for ``suffix_first_percent`` of the others

    The cuts depend on the seed and the id alone, so reruns agree and repeated rows come out
    alike. A null id counts as an empty one. Other columns are ignored.
    """
    one, two, three, four = draws(id_col, seed)
    text = F.coalesce(F.col(text_col), F.lit(""))
    plain = (text == "") | text.rlike(HAS_MARK) | (three % 100 >= 100 - plain_percent)
    form = F.when(plain, PLAIN).when(four % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    given = docs.select(F.col(id_col).alias("id"), text.alias("text"), form.alias("form"), one.alias("one"), two.alias("two"))

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = batch.column(2).to_numpy(zero_copy_only=False)
            cuts = np.column_stack((batch.column(3).to_numpy(), batch.column(4).to_numpy()))
            for row, texts in parts(batch.column(1)):
                rows = slice(row, row + len(texts))
                out, sizes = rearranged(texts, forms[rows], cuts[rows])
                prefix, middle = (pc.if_else(pa.array(forms[rows] != PLAIN), pa.array(x), None) for x in sizes.T)
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], batch.column(2)[rows], prefix, middle, out.cast(pa.string())],
                                                 names=["id", "form", "prefix_chars", "middle_chars", "output"])

    id_type = given.schema["id"].dataType.simpleString()
    moved = given.mapInArrow(move, f"id {id_type}, form string, prefix_chars long, middle_chars long, output string")
    return moved.withColumnRenamed("id", id_col)


def restored(moved: DataFrame) -> DataFrame:
    """Add ``restored``, the original text, to rows with the ``form`` and ``output`` of ``fill_in_middle``."""
    names = moved.columns
    form_at, output_at = names.index("form"), names.index("output")

    def back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = batch.column(form_at).to_numpy(zero_copy_only=False)
            for row, texts in parts(batch.column(output_at)):
                rows = slice(row, row + len(texts))
                yield pa.RecordBatch.from_arrays([*(column[rows] for column in batch.columns),
                                                  rebuilt(texts, forms[rows]).cast(pa.string())], names=[*names, "restored"])

    return moved.mapInArrow(back, T.StructType([*moved.schema, T.StructField("restored", T.StringType())]))
