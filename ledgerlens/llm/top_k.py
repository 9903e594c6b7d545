"""Exact top-k search by inner product over a bit-sliced index.

A block of vectors is stored as bitmaps: one for each dimension and binary digit, with a bit for
each vector. A query's scores come from adding shifted bitmaps, for all vectors of the block at
once, as bitmaps of the scores' digits. The best rows are then selected from the most
significant digit downward, and rows that tie for the last places are resolved by id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored

BLOCK = 32_768
QUERIES = 4_096
_INDEX = "block long, part int, digits int, low long, bits binary"


def build_index(vectors: DataFrame, block: int = BLOCK) -> DataFrame:
    """The bit-sliced index of ``vectors`` (id, values array<long>).

    A row holds one dimension of a block: ``digits`` bitmaps of the values less ``low``. Part
    -1 holds the ids, in order, and part -2 the lengths of shorter vectors' missing ends as zeros.
    """
    blocks = max(1, -(-vectors.count() // block))

    def slices(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        width = max(map(len, rows["values"]))
        values = np.zeros((len(rows), width), dtype=np.int64)
        for row, x in enumerate(rows["values"]):
            values[row, :len(x)] = x
        out = [(rows["block"].iloc[0], -1, 0, 0, rows["id"].to_numpy(np.int64).tobytes())]
        for part, column in enumerate(values.T):
            low = int(column.min())
            digits = (int(column.max()) - low).bit_length()
            bits = np.stack([_pack(column - low >> digit & 1) for digit in range(digits)]) if digits else np.empty(0)
            out.append((out[0][0], part, digits, low, bits.tobytes()))
        return pd.DataFrame(out, columns=["block", "part", "digits", "low", "bits"])

    return vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).groupBy("block").applyInPandas(slices, _INDEX)


def _pack(bits: np.ndarray) -> np.ndarray:
    """A bitmap of 64-bit words; the bits beyond the rows are 0."""
    packed = np.packbits(bits.astype(bool), bitorder="little")
    return np.pad(packed, (0, -len(packed) % 8)).view(np.uint64)


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _add(columns: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Sum bitmaps of different weight: three of one weight become one of it and one of the next."""
    out = []
    at = 0
    while at < len(columns):
        if at + 1 == len(columns):
            columns.append([])
        stack = np.concatenate(columns[at]) if columns[at] else None
        while stack is not None and len(stack) > 1:
            third = len(stack) // 3
            if third:
                a, b, c = stack[:third], stack[third:2 * third], stack[2 * third:3 * third]
                half = a ^ b
                columns[at + 1].append(a & b | half & c)
                stack = np.concatenate((half ^ c, stack[3 * third:]))
            else:
                columns[at + 1].append(stack[:1] & stack[1:])
                stack = stack[:1] ^ stack[1:]
        if stack is None and not any(columns[at + 1:]):
            break
        out.append(stack[0] if stack is not None else None)
        at += 1
    return out


def block_scores(query: np.ndarray, index: list[tuple[int, int, np.ndarray]], words: int) -> tuple[list, int]:
    """The digits of all rows' inner products with the query, as bitmaps, and what to add to them.

    A negative factor is applied to the complement of the digits, so every addend is positive.
    """
    columns: list[list[np.ndarray]] = [[]]
    base = 0
    for factor, (digits, low, bits) in zip(query.tolist(), index):
        base += factor * low
        if factor < 0:
            base += factor * ((1 << digits) - 1)
            bits = ~bits
        factor = abs(factor)
        for shift in range(factor.bit_length()):
            if factor >> shift & 1:
                columns += [[] for _ in range(shift + digits + 1 - len(columns))]
                for digit in range(digits):
                    columns[shift + digit].append(bits[digit:digit + 1])
    return [np.zeros(words, np.uint64) if x is None else x for x in _add(columns)], base


def select_top(digits: list[np.ndarray], rows: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows with the ``k`` highest values, ties to the first rows, and their values as read from the digits."""
    tied = _pack(np.ones(rows))
    sure = np.zeros_like(tied)
    for bitmap in reversed(digits):
        better = tied & bitmap
        if int(np.bitwise_count(sure | better).sum()) >= k:
            tied = better
        else:
            sure, tied = sure | better, tied & ~bitmap
    chosen = _rows(sure)
    chosen = np.concatenate((chosen, _rows(tied)[:max(0, k - len(chosen))]))
    word, bit = chosen >> 6, (chosen & 63).astype(np.uint64)
    values = np.zeros(len(chosen), dtype=np.int64)
    for digit, bitmap in enumerate(digits):
        values += (bitmap[word] >> bit & np.uint64(1)).astype(np.int64) << digit
    return chosen, values


def _search(index: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    parts = {row.part: row for row in index.itertuples()}
    ids = np.frombuffer(parts.pop(-1).bits if -1 in parts else b"", dtype=np.int64)
    words = -(-len(ids) // 64)
    slices = [(parts[p].digits, parts[p].low, np.frombuffer(parts[p].bits, np.uint64).reshape(parts[p].digits, -1)
               if parts[p].digits else np.empty((0, words), np.uint64)) for p in sorted(parts)]
    found = []
    for own, query in zip(queries["id"], queries["values"]) if len(ids) else ():
        digits, base = block_scores(np.asarray(query), slices, words)
        rows, values = select_top(digits, len(ids), k + 1)  # one more, as the query may find itself
        found.append(pd.DataFrame({"query_id": own, "vec_id": ids[rows], "score": values + base}))
    found = pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    found = found[found["query_id"] != found["vec_id"]].astype("int64")
    found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found.groupby("query_id").head(k)


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 1024) -> DataFrame:
    """(id, values) with each component as floor(scale * x).

    Vectors that have no id, are null or hold null, NaN or infinity take no part.
    """
    values = F.col(vector_col).cast("array<double>")
    usable = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.where(usable & F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"),
                                        F.transform(values, lambda x: F.floor(x * scale)).alias("values"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, block: int = BLOCK, per_block: int = QUERIES) -> DataFrame:
    """For each query the ``k`` vectors with the highest inner product, ties to the smaller id.

    Both inputs are (id, values array<long>) as given by ``quantised``; ids are unique. A vector
    isn't compared with the query of its own id. Missing components of shorter vectors count as
    0. Scores must fit into 63 bits. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Blocks of queries meet blocks of the index, each pair in a task of its own; every
    block then sends ``k`` rows a query.
    """
    index = stored(build_index(vectors, block), "bit-slices")
    blocks, query_blocks = max(1, -(-vectors.count() // block)), max(1, -(-queries.count() // per_block))
    spread = lambda n, name: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias(name)
    left = index.select("*", spread(query_blocks, "queries"))
    right = queries.select("*", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).alias("queries"), spread(blocks, "block"))

    def search(slices: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        return _search(slices, asked, k)

    found = left.groupBy("block", "queries").cogroup(right.groupBy("block", "queries")).applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
