"""Finding passages of benchmarks in training documents, so that they can be removed.

A passage counts if it has ten words in a row in common with a benchmark item, or all words of a
shorter item. Each task indexes the words of its own documents (see ``fm_index``) and searches
all phrases in that index, so the documents are read once and never shuffled. Stretches that have
too few of the benchmarks' words in a row to hold any phrase stay out of the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.fm_index import FMIndex
from ledgerlens.llm.tables import stored
from ledgerlens.llm.utf8 import CodePoints, bytes_of, texts_of
from ledgerlens.llm.words import find_words

WINDOW = 10
PIECE, PIECES = 1000, 2000  # words in a piece of an item, and pieces searched at once: 16 MB of hashes
SLICE, SHARD = 1 << 20, 1 << 20  # bytes hashed and words indexed at a time
SPANS = "array<struct<first:int,last:int,start:int,end:int>>"

# Letters in lower case; bytes that are neither ASCII letters, digits nor part of other characters are spaces.
WORD_BYTES = np.array([b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 32
                       for b in range(256)], dtype=np.uint8)


def _slices(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the data into slices of about ``SLICE`` bytes, never within a word."""
    start = 0
    while start < len(data):
        end = start + SLICE
        while end < len(data):
            spaces = np.flatnonzero(WORD_BYTES[data[end:end + SLICE]] == 32)
            text = offsets[np.searchsorted(offsets, end)]
            near = min(end + int(spaces[0]) if len(spaces) else end + SLICE, int(text))
            if len(spaces) or near == text:
                end = near
                break
            end = near
        end = min(end, len(data))
        yield start, end
        start = end


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first and end byte of all words, and how many words come before each text and in all."""
    data, offsets = bytes_of(texts)
    hashes, starts, ends = [], [], []
    for begin, end in _slices(data, offsets):
        edges = np.concatenate(([begin], offsets[(offsets > begin) & (offsets < end)], [end])) - begin
        words = find_words(texts_of(WORD_BYTES[data[begin:end]], edges))
        hashes.append(words.hash.view(np.int64))
        starts.append((begin + words.start).astype(np.int32))
        ends.append((begin + words.end).astype(np.int32))
    if not hashes:
        hashes, starts, ends = [np.empty(0, np.int64)], [np.empty(0, np.int32)], [np.empty(0, np.int32)]
    starts = np.concatenate(starts)
    return np.concatenate(hashes), starts, np.concatenate(ends), np.searchsorted(starts, offsets)


def item_pieces(items: DataFrame, id_col: str, text_col: str, window: int = WINDOW) -> DataFrame:
    """(item, words) with the word hashes of each item, in pieces of bounded length that share ``window`` - 1 words."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, _, _, bounds = words_of(batch.column(1).cast(pa.large_string()))
            rows, pieces = [], []
            for row, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                for at in range(start, max(end - window + 1, start + (end > start)), PIECE - window + 1):
                    rows.append(row)
                    pieces.append(hashes[at:min(at + PIECE, end)])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())),
                                              pa.array(pieces, pa.list_(pa.int64()))], names=["item", "words"])

    texts = items.select(F.col(id_col).cast("string").alias("item"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(cut, "item string, words array<long>")


def _ranges(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``n`` of them."""
    return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())


class Phrases:
    """All different windows of some pieces, and the items that have each."""

    def __init__(self, items: list[str | None], words: np.ndarray, sizes: np.ndarray, window: int):
        self.vocabulary, codes = np.unique(words, return_inverse=True)
        n = np.maximum(sizes - window + 1, 1)
        piece = np.repeat(np.arange(len(sizes)), n)
        start = (np.cumsum(sizes) - sizes)[piece] + np.arange(len(piece)) - np.repeat(np.cumsum(n) - n, n)
        place = np.arange(window)
        inside = place < sizes[piece][:, None]
        windows = np.where(inside, np.append(codes + 1, 0)[np.where(inside, start[:, None] + place, 0)], 0)
        self.windows, which = np.unique(windows.reshape(-1, window), axis=0, return_inverse=True)
        self.lengths = np.count_nonzero(self.windows, axis=1)
        self.names = sorted({item for item in items if item is not None})
        number = {name: i for i, name in enumerate(self.names)}
        owner = np.array([number.get(item, -1) for item in items], dtype=np.int64)[piece]
        pairs = np.unique(np.stack((which.reshape(-1), owner), axis=1)[owner >= 0], axis=0)
        self.first, self.owners = np.searchsorted(pairs[:, 0], np.arange(len(self.windows) + 1)), pairs[:, 1]

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word in the vocabulary, from 1; 0 for others."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), dtype=np.int32)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0).astype(np.int32)

    def occurrences(self, codes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(word, window) of each place where a window begins among the words of texts, a shard at a time."""
        if not len(self.windows) or not codes.any():
            return
        breaks = codes == 0
        new = breaks.copy()
        new[1:] |= breaks[:-1]
        new[bounds[:-1][bounds[:-1] < len(codes)]] = True
        run = np.cumsum(new) - 1
        words = np.flatnonzero(~breaks & (np.bincount(run) >= self.lengths.min())[run])
        if not len(words):
            return
        place = np.arange(len(words)) + np.cumsum(np.diff(run[words], prepend=run[words[0]]) > 0)
        symbols, word = np.zeros(place[-1] + 1, dtype=np.int64), np.zeros(place[-1] + 1, dtype=np.int64)
        symbols[place], word[place] = codes[words], words
        for at in range(0, len(symbols), SHARD):
            index = FMIndex(np.append(symbols[at:at + SHARD + self.windows.shape[1] - 1], 0))
            low, high = index.search(self.windows, self.lengths)
            n = high - low
            yield word[at + index.locate(_ranges(low, n))], np.repeat(np.arange(len(n)), n)


def _search(found: DataFrame, phrases: tuple) -> DataFrame:
    """Add the places of the phrases, and their items, to those found so far."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Phrases(*phrases)
        for batch in batches:
            texts = batch["text"].cast(pa.large_string()).fill_null("")
            hashes, starts, ends, bounds = words_of(texts)
            change = np.zeros(len(hashes) + 1, dtype=np.int32)
            before, per_text = batch["spans"].flatten(), batch["spans"].value_lengths().to_numpy()
            for name, step in (("first", 1), ("last", -1)):
                np.add.at(change, before.field(name).to_numpy() + np.repeat(bounds[:-1], per_text), step)
            pairs = [np.empty(0, dtype=np.int64)]
            for word, window in known.occurrences(known.codes(hashes), bounds):
                np.add.at(change, word, 1)
                np.add.at(change, word + known.lengths[window], -1)
                text = np.searchsorted(bounds, word, side="right") - 1
                pairs.append(np.unique(text * len(known.windows) + window))
            text, window = np.divmod(np.unique(np.concatenate(pairs)), max(len(known.windows), 1))
            n = known.first[window + 1] - known.first[window]
            owned = np.unique(np.repeat(text, n) * max(len(known.names), 1) + known.owners[_ranges(known.first[window], n)])
            items = batch["items"].to_pylist()
            for text, item in zip(*(x.tolist() for x in np.divmod(owned, max(len(known.names), 1)))):
                items[text].append(known.names[item])

            hit = np.cumsum(change[:-1]) > 0
            opens = hit.copy()
            opens[1:] &= ~hit[:-1]
            opens[bounds[:-1][bounds[:-1] < len(hit)]] |= hit[bounds[:-1][bounds[:-1] < len(hit)]]
            first = np.flatnonzero(opens)
            last = first + np.add.reduceat(hit, first, dtype=np.int64) if len(first) else first
            text = np.searchsorted(bounds, first, side="right") - 1
            columns = {"first": first - bounds[text], "last": last - bounds[text], "start": first, "end": first}
            if len(first):
                data, offsets = bytes_of(texts)
                points = CodePoints(data)
                origin = points.number(offsets[text])
                columns |= {"start": points.number(starts[first]) - origin, "end": points.number(ends[last - 1]) - origin}
            spans = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in columns.values()], list(columns))
            spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)), spans)
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"], "text": batch["text"], "n_words": pa.array(np.diff(bounds)), "spans": spans,
                "items": pa.array([sorted(set(x)) for x in items], pa.list_(pa.string()))})

    return found.mapInArrow(search, found.schema)


def benchmark_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """The passages of each document that benchmark items have too; one row per input row.

    Returns ``id_col``, ``text``, ``n_words``, ``spans`` and ``items``. Each span is a longest unbroken stretch of words
    that lie in common windows: ``first`` and ``last`` word, from 0 and exclusive, and ``start`` and ``end`` in code
    points. ``items`` are the ids of the items found, as text and in order. Words are runs of ASCII letters,
    digits and all other characters beyond ASCII; case counts only for these. They are compared by 64-bit hashes.

    A null text has no words and stays null. An item without id is searched but not listed; one
    without words is never found. Other columns are ignored. The items are searched in
    blocks of bounded size, so there may be any number, each of any length.
    """
    pieces = stored(item_pieces(items, item_col, item_text_col, window).distinct(), "benchmark-pieces")
    blocks = max(1, -(-pieces.count() // PIECES))
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"),
                        F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        own = pieces.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block).toArrow().combine_chunks()
        words = own["words"].combine_chunks()
        phrases = (own["item"].to_pylist(), words.flatten().to_numpy(), words.value_lengths().to_numpy().astype(np.int64), window)
        found = _search(found, phrases)
    return found.withColumnRenamed("id", id_col)


def without_passages(found: DataFrame) -> DataFrame:
    """The rows of ``benchmark_passages`` with the passages cut out of ``text``."""
    text_at, spans_at = found.columns.index("text"), found.columns.index("spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_at).to_pylist()
            for row, spans in enumerate(batch.column(spans_at).to_pylist()):
                if spans:
                    edges = [0, *(edge for span in spans for edge in (span["start"], span["end"])), None]
                    texts[row] = "".join(texts[row][a:b] for a, b in zip(edges[::2], edges[1::2]))
            yield batch.set_column(text_at, "text", pa.array(texts, pa.string()))

    return found.mapInArrow(cut, found.schema)


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of each document also stands in benchmark items, and in which."""
    found = benchmark_passages(docs, items)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["last"] - span["first"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
                        "spans")
