"""Removing lines that repeat across documents, alike or with one word changed.

The first occurrence of a line, by document id and place, stays. Copies are found by the hash
of the whole line, however short. Longer lines within one edited word of each other are found through their deletion neighbourhood: every variant with one word
left out is a hashed key. Equal keys with the same place left out differ by one replaced
word; a key that equals a whole line shows one word added. Only lines that share a half with
another line can be that close, so only these are expanded. Of lines that are close to each other the
earliest stay, and a line goes only if it is close to one that stays, which their words confirm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.tables import stored, unused_name
from ledgerlens.llm.words import U64, WORDS, Sums, Words, find_words, mix, parts

NEWLINE = 10


def _line_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, number within the text, first word and end word of every line that has words."""
    breaks = np.flatnonzero(words.data == NEWLINE)
    before = np.searchsorted(breaks, words.start)
    if not len(before):
        return (np.empty(0, np.int64),) * 4
    new = np.ones(len(before), dtype=bool)
    new[1:] = (before[1:] != before[:-1]) | (words.row[1:] != words.row[:-1])
    first = np.flatnonzero(new)
    row = words.row[first]
    return row, before[first] - np.searchsorted(breaks, words.offsets[row]), first, np.append(first[1:], len(before))


def _describe(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Hash each line and, from ``min_words`` on, its halves: any line within one word shares one of them at least."""
    for batch in batches:
        for at, texts in parts(batch.column(1)):
            words = find_words(texts)
            row, line, first, end = _line_words(words)
            sums, n = Sums(words.hash, WORDS), end - first
            long, halves = n >= min_words, []
            for half in ((n - 1) // 2, n // 2):
                salt = half.astype(np.uint64) * U64(0x9E6C63D0876A9A47)
                halves += [mix(sums.run(first, first + half) + salt), mix(sums.run(end - half, end) ^ ~salt)]
            keys = pa.array(np.stack(halves, axis=1)[long].reshape(-1).view(np.int64))
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(long * 4)).astype(np.int32)), keys)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at + row)), pa.array(line.astype(np.int32)),
                 pa.array(mix(sums.run(first, end)).view(np.int64)), lists], names=["id", "line", "whole", "halves"])


def _variants(batches: Iterator[pa.RecordBatch], id_at: int, text_at: int) -> Iterator[pa.RecordBatch]:
    """The keys of the lines listed in the last column: the whole line (place -1), with its words' hashes, and the line without each word."""
    for batch in batches:
        batch = batch.filter(pc.is_valid(batch.column(batch.num_columns - 1)))
        ids, wanted = batch.column(id_at).cast(pa.int64()), batch.column(batch.num_columns - 1)
        for at, texts in parts(batch.column(text_at)):
            words = find_words(texts)
            row, line, first, end = _line_words(words)
            lists = wanted.slice(at, len(texts))
            asked = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy()) << 32 | lists.flatten().to_numpy()
            use = np.isin(row << 32 | line, asked)
            row, line, first, end = row[use], line[use], first[use], end[use]
            sums, n = Sums(words.hash, WORDS), end - first
            which = np.repeat(np.arange(len(row)), n)
            place = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
            out = first[which] + place
            up, _ = WORDS.upto(int(n.max(initial=0)) + 1)
            without = sums.run(first[which], out) + sums.run(out + 1, end[which]) * up[place]
            key = np.concatenate((sums.run(first, end), without))
            bounds = np.concatenate(([0], np.cumsum(n), np.full(len(which), n.sum()))).astype(np.int32)
            own = pa.ListArray.from_arrays(pa.array(bounds), pa.array(words.hash[first[which] + place].view(np.int64)))
            which = np.concatenate((np.arange(len(row)), which))
            place = np.concatenate((np.full(len(row), -1), place))
            yield pa.RecordBatch.from_arrays(
                [pa.array(mix(key).view(np.int64)), pa.array(place.astype(np.int32)),
                 ids.take(pa.array(at + row[which])), pa.array(line[which].astype(np.int32)), own],
                names=["key", "place", "id", "line", "words"])


def _close_to_kept(links: DataFrame) -> DataFrame:
    """The lines (id, line) that go, each with the earliest line that stays and is close to it (``kept``).

    ``links`` has the shared keys of each line. A line stays if no earlier one that may stay is close to
    it, and goes once an earlier one does stay; this is repeated until all are decided, which takes a few
    rounds unless lines form a long chain. A key's earliest lines are found by grouping, so
    that the many lines of one template aren't gathered in a task.
    """
    here = F.struct("id", "line")
    live, gone = links.withColumn("stays", F.lit(False)), None
    while True:
        earliest = lambda name, rows: [F.min(F.when(rows, here)).alias(f"{name}_first"),
                                       F.min(F.when(rows & F.col("stays"), here)).alias(f"{name}_kept")]
        whole = F.col("place") < 0
        alike = live.where(~whole).groupBy("key", "place").agg(*earliest("alike", F.lit(True)))
        others = live.groupBy("key").agg(*earliest("whole", whole), *earliest("longer", ~whole))
        seen = live.join(alike, ["key", "place"], "left").join(others, "key")
        before = lambda c: F.when(F.col(c) < here, F.col(c))
        near = lambda kind: F.when(whole, before(f"longer_{kind}")).otherwise(F.least(before(f"alike_{kind}"), before(f"whole_{kind}")))
        found = seen.groupBy("id", "line").agg(F.min(near("first")).alias("earlier"), F.min(near("kept")).alias("kept"))
        found = stored(found, "close-lines")
        going = found.where("kept IS NOT NULL").select("id", "line", "kept")
        gone = going if gone is None else gone.unionByName(going)
        if found.where("kept IS NULL AND earlier IS NOT NULL").isEmpty():
            return gone
        decided = found.where("kept IS NULL").select("id", "line", F.col("earlier").isNull().alias("stays"))
        live = links.join(decided, ["id", "line"])


def _within_one_word(left, right) -> F.Column:
    """Whether two arrays of words differ by one added, missing or replaced word at most."""
    shorter, longer = (F.when((F.size(left) <= F.size(right)) == first, left).otherwise(right) for first in (True, False))
    differ = F.zip_with(F.slice(longer, 1, F.size(shorter)), shorter, lambda x, y: x != y)
    place = F.array_position(differ, True).cast("int")  # 0 if none does
    rest = lambda words, start: F.slice(words, start, F.size(words) + 1)
    same_length = F.size(left) == F.size(right)
    return F.when(place == 0, F.size(longer) - F.size(shorter) <= 1).when(same_length, rest(longer, place + 1) == rest(shorter, place + 1)) \
        .otherwise((F.size(longer) - F.size(shorter) == 1) & (rest(longer, place + 1) == rest(shorter, place)))


def _with_lines(docs: DataFrame, lines: DataFrame, id_col: str) -> DataFrame:
    """The documents and, as last column, the numbers of their lines in ``lines`` (id, line), or null.

    Texts are needed beside their lines twice, to expand lines and to remove them. As both
    joins keep all rows and columns of the documents, Spark shuffles these once for the two.
    """
    docs = docs.drop("n_removed")
    key, numbers = unused_name(docs, "_id"), unused_name(docs, "_lines")
    listed = lines.groupBy(F.col("id").alias(key)).agg(F.collect_set("line").alias(numbers))
    return docs.join(listed, docs[id_col] == listed[key], "left").drop(key)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 8) -> DataFrame:
    """(id, line) of every line that repeats an earlier one that stays, up to one added, missing or replaced word.

    Lines are split at newlines and count from 0; white space within them doesn't matter. Those of
    fewer than ``min_words`` words must be equal, as one word can change all they say. Lines without
    words are never listed. Earlier means a smaller id, or the same id and a smaller line.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where(
        "id IS NOT NULL AND text IS NOT NULL")
    lines = stored(texts.mapInArrow(lambda batches: _describe(batches, min_words),
                                    "id long, line int, whole long, halves array<long>"), "lines")
    here = F.struct("id", "line")
    different = stored(lines.groupBy("whole").agg(F.min(F.struct("id", "line", "halves")).alias("first"))
                       .select("whole", "first.*"), "different-lines")
    copies = lines.join(different.select("whole", F.struct("id", "line").alias("first")), "whole") \
        .where(here != F.col("first")).select("id", "line")

    halves = different.select("id", "line", F.explode(F.array_distinct("halves")).alias("half"))
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half")
    close = _with_lines(docs, halves.join(shared, "half"), id_col)
    id_at, text_at = close.columns.index(id_col), close.columns.index(text_col)
    keys = stored(close.mapInArrow(lambda batches: _variants(batches, id_at, text_at),
                                   "key long, place int, id long, line int, words array<long>"), "line-keys")
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    links = stored(keys.drop("words").join(shared, "key"), "line-links")
    words = keys.where("place < 0").select("id", "line", "words")
    going = _close_to_kept(links).select("id", "line", F.col("kept.id").alias("kept_id"), F.col("kept.line").alias("kept_line"))
    pairs = going.join(words, ["id", "line"]).join(words.toDF("kept_id", "kept_line", "kept_words"), ["kept_id", "kept_line"])
    near = stored(pairs.where(_within_one_word(F.col("words"), F.col("kept_words"))).select("id", "line"), "near-lines")
    # A copy of a line that goes is close to the same line that stays.
    return copies.union(near).distinct()


def without_lines(docs: DataFrame, lines: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the given (id, line) lines, and ``n_removed``, how many went."""
    joined = _with_lines(docs, lines, id_col)
    where = joined.columns.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = batch.column(where).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()
            for row, gone in enumerate(removed):
                if gone and texts[row] is not None:
                    gone = set(gone)
                    texts[row] = "\n".join([x for i, x in enumerate(texts[row].split("\n")) if i not in gone])
            columns = batch.columns[:-1]
            columns[where] = pa.array(texts, pa.string())
            counts = pa.array([len(gone or ()) for gone in removed], pa.int64())
            yield pa.RecordBatch.from_arrays([*columns, counts], names=[*batch.schema.names[:-1], "n_removed"])

    schema = T.StructType([*joined.schema[:-1], T.StructField("n_removed", T.LongType())])
    return joined.mapInArrow(cut, schema)


def deduplicated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 8) -> DataFrame:
    """The documents with repeated lines removed, and ``n_removed``.

    One row per input row. A null text stays null, and a text all of whose lines are
    repeated becomes empty or keeps its blank lines. Ids must be unique and fit into a
    long; a text without id stays as it is. Other columns pass through, except for an own ``n_removed``.
    """
    return without_lines(docs, repeated_lines(docs, id_col, text_col, min_words), id_col, text_col)
