"""Packing tokenised documents into sequences by best fit.

Documents and gaps are kept as sorted runs of equal length, so the matching handles any number
of documents in a few thousand steps: it takes the longest documents not yet placed and gives them
the smallest gaps that hold them, by rank where there are more of one than of the other. This
runs on the driver, over one count for each length. The documents themselves stay
distributed: each finds its place from its rank among those of its length.
"""

from __future__ import annotations

import base64
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored
from ledgerlens.llm.words import parts

SEQUENCE = 2048
BLOCK = 100_000
END_OF_DOCUMENT = np.uint32(0)
WIDE_SPACE = r" ([\t-\r\x{85}\p{Z}]|\z)"


# How the byte-level vocabularies split a text before they join bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"


class Tokens:
    """Token ids of whole batches of texts.

    Byte-level tokenizers never join a space and the word after it to what stands before,
    so a text's ids are those of its words. Words repeat; each is encoded once in a batch.
    Texts in which a space precedes other white space or the end split otherwise and are encoded whole.
    """

    def __init__(self, ranks_file: str):
        import tiktoken
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens={SPECIAL: len(ranks)})
        self.opens_word = np.zeros(len(ranks) + 1, dtype=bool)
        self.opens_word[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all")

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and where each text's ids start and end among them."""
        whole = pc.or_(pc.match_substring(texts, SPECIAL), pc.match_substring_regex(texts, WIDE_SPACE))
        words = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        later = np.ones(bounds[-1], dtype=bool)  # a text's first word has no space before it
        later[bounds[:-1]] = False
        words = words.flatten()
        heads = pc.if_else(whole, texts, words.filter(pa.array(~later))).to_pylist()
        words = words.filter(pa.array(later)).dictionary_encode()
        empty, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
        spaced = pc.binary_join_element_wise(empty, words.dictionary, space)  # its data is all words in a row
        ids = [self.encode(spaced.buffers()[2].to_pybytes().decode() if len(spaced) else "")]
        starts = np.flatnonzero(self.opens_word[ids[0]])
        ids += map(self.encode, heads)
        sizes = np.array([len(x) for x in ids])
        starts = np.concatenate((starts, np.cumsum(sizes)))
        code = np.empty(len(later), dtype=np.int64)
        code[later] = words.indices.to_numpy()
        code[~later] = len(spaced) + np.arange(len(texts))
        first, lengths = starts[:-1][code], np.diff(starts)[code]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        return np.concatenate(ids)[np.repeat(first - ends[:-1], lengths) + np.arange(ends[-1])], ends[bounds]


def token_pieces(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = SEQUENCE) -> DataFrame:
    """Tokenise documents, end each with id 0 and cut those beyond ``capacity`` into pieces.

    All pieces of a cut document are full, except for the first. Returns ``id_col``, ``piece``,
    ``start``, ``length`` and ``ids_crc32``. The text of a special token stands for that token.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Tokens(ranks_file)
        for batch in batches:
            for first, texts in parts(batch.column(1), 8 << 20):
                pieces = []
                ids, bounds = tokens.of(texts)
                for row in range(len(texts)):
                    own = np.append(ids[bounds[row]:bounds[row + 1]], END_OF_DOCUMENT)
                    at, end = 0, len(own) % capacity or capacity
                    while at < len(own):
                        pieces.append((first + row, at and 1 + (at - 1) // capacity, at, end - at, zlib.crc32(own[at:end])))
                        at, end = end, end + capacity
                rows, *columns = map(pa.array, zip(*pieces))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), columns[0].cast(pa.int32()), *columns[1:]],
                                                 names=["id", "piece", "start", "length", "ids_crc32"])

    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    pieces = docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        cut, f"id {id_type}, piece int, start long, length long, ids_crc32 long")
    return pieces.withColumnRenamed("id", id_col)


def best_fit(counts: dict[int, int], capacity: int = SEQUENCE) -> np.ndarray:
    """Where runs of equal pieces go: rows of (length, first rank, number of pieces, first sequence, offset).

    ``counts`` has the number of pieces by length. Ranks count from 0 within a length. The
    pieces of a row go to as many sequences with consecutive numbers, all at the same offset.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # size: runs of sequences (first, number)
    sizes: list[int] = []  # the gaps' sizes in order
    moves, sequences = [], 0

    def put_back(size: int, first: int, number: int) -> None:
        if size and number:
            if size not in gaps:
                gaps[size] = []
                insort(sizes, size)
            gaps[size].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                size = sizes[at]
                first, number = gaps[size].pop()
                if not gaps[size]:
                    del gaps[size], sizes[at]
            else:  # nothing holds the rest: open sequences for it, shared by as many as fit into one
                size, first, number = capacity, sequences, -(-left // (capacity // length))
                sequences += number
            used = min(left, number)
            moves.append((length, rank, used, first, capacity - size))
            put_back(size, first + used, number - used)
            put_back(size - length, first, used)
            rank, left = rank + used, left - used
    return np.array(moves, dtype=np.int64).reshape(-1, 5)


def packed(pieces: DataFrame, id_col: str = "doc_id", capacity: int = SEQUENCE, block: int = BLOCK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens (``length``).

    Sequences are filled from offset 0 without gaps. Rows may repeat; each gets a place of
    its own. What every task gets to know is the list of runs, whose size depends on the
    capacity and not on the number of pieces.
    """
    pieces = stored(pieces, "token-pieces")
    blocks = max(1, -(-pieces.count() // block))
    pieces = pieces.withColumn("_block", F.pmod(F.xxhash64(id_col, "piece"), F.lit(blocks)))
    sizes = stored(pieces.groupBy("length", "_block").agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    counts = {row.length: row.n for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    moves = best_fit(counts, capacity)
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "_block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy("length", "_block").orderBy(id_col, "piece")) - 1
    ranked = pieces.withColumn("_rank", within).join(firsts, ["length", "_block"]) \
        .withColumn("_rank", F.col("_rank") + F.col("_first")).drop("_first", "_block")
    keys = moves[:, 0] << 40 | moves[:, 1]
    order = np.argsort(keys)
    keys, moves = keys[order], moves[order]

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            rank = rows.pop("_rank").to_numpy()
            run = moves[np.searchsorted(keys, rows["length"].to_numpy() << 40 | rank, side="right") - 1]
            yield rows.assign(sequence_id=run[:, 3] + rank - run[:, 1], offset=run[:, 4])

    columns = ranked.drop("_rank").schema
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns) + ", sequence_id long, offset long"
    return ranked.mapInPandas(place, schema).select(*pieces.drop("_block").columns, "sequence_id", "offset")


def packed_documents(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
                     capacity: int = SEQUENCE) -> DataFrame:
    """Pack all documents into as few sequences as best fit finds; one row per piece.

    A null or empty text is the closing id alone. Repeated rows are packed each. Other columns are ignored.
    """
    return packed(token_pieces(docs, ranks_file, id_col, text_col, capacity), id_col, capacity)
