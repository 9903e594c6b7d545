"""Near-duplicate documents by DartMinHash signatures.

A text is a weighted set: its runs of five words, weighted by how often each occurs.
Darts are thrown into the region that each element covers (its weight along one axis, the
rank along the other). Position and rank of a dart depend only on the element, so texts
that share elements share darts. Every dart belongs to one of ``COORDINATES`` signature
coordinates, and the earliest dart of each is the signature. Two texts agree in a
coordinate with the probability of their weighted Jaccard similarity.

Signatures are joined by bands of coordinates. A band shared by many texts is not
expanded into pairs: each text is first compared with a few leaders of the band, and every
compared pair is verified on the whole texts. Linked texts form one class.

Where a band still holds several classes, its texts are joined on their rarest runs of words.
Similar texts have one of these in common, so no such pair is missed, while texts that only
share boilerplate don't meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.tables import stored
from ledgerlens.llm.words import U64, WORDS, Sums, find_words, mix, parts, shingles

COORDINATES, BAND = 100, 5
SHINGLE_BITS = 48
_ELEMENT = U64((1 << SHINGLE_BITS) - 1)


def occurrences(row: np.ndarray, shingle: np.ndarray) -> np.ndarray:
    """One value per unit of weight, sorted: the row above ``SHINGLE_BITS``, the unit's hash below.

    The n-th occurrence of a shingle hashes alike in every text, so the number of values
    that two texts share is the sum of the smaller weights.
    """
    keys = np.sort((row.astype(np.uint64) << U64(SHINGLE_BITS)) | (shingle & _ELEMENT))
    place = np.arange(len(keys))
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    nth = place - np.maximum.accumulate(np.where(new, place, 0))
    unit = np.where(nth > 0, mix(keys + nth.astype(np.uint64) * U64(0x632BE59BD9B4E019)), keys) & _ELEMENT
    return (keys & ~_ELEMENT) | unit


def _uniform(x: np.ndarray) -> np.ndarray:
    """Evenly spread numbers in (0, 1] from hashes."""
    return ((x >> U64(11)).astype(np.float64) + 1.0) * 2.0 ** -53


def signatures(units: np.ndarray, rows: int, size: int = COORDINATES) -> np.ndarray:
    """The earliest dart of each coordinate for ``rows`` weighted sets; 0 in every place for an empty one.

    Ranks are thrown up to a limit that gives a text about ``size * (log(size) + 3)``
    darts whatever its length. If a coordinate stays empty, the text's limit is doubled;
    the darts below the old limit stay the same.
    """
    out = np.zeros((rows, size), dtype=np.uint64)
    row = (units >> U64(SHINGLE_BITS)).astype(np.int64)
    weight = np.bincount(row, minlength=rows)
    limit = size * (np.log(size) + 3) / np.maximum(weight, 1)
    open_rows = weight > 0
    while open_rows.any():
        mine = open_rows[row]
        out[open_rows] = _throw(row[mine], units[mine] & _ELEMENT, limit, rows, size)[open_rows]
        open_rows = open_rows & (out == 0).any(axis=1)
        limit = limit * 2
    return out


def _throw(row, element, limit, rows, size):
    layers = np.ceil(limit[row]).astype(np.int64)  # ranks are thrown in layers one unit thick
    row, element = np.repeat(row, layers), np.repeat(element, layers)
    layer = np.arange(len(row)) - np.repeat(np.cumsum(layers) - layers, layers)
    state = mix(element + (layer.astype(np.uint64) + U64(1)) * U64(0x8EBC6AF09C88C6E3))
    rank, top = np.zeros(len(row)), np.minimum(limit[row] - layer, 1.0)
    layer = layer.astype(np.float64)
    found = []
    while len(row):
        rank = rank - np.log(_uniform(state))
        hit = rank < top
        row, layer, top, rank, state = row[hit], layer[hit], top[hit], rank[hit], state[hit]
        dart = mix(state ^ U64(0x589965CC75374CC3))
        found.append((row * size + (dart % U64(size)).astype(np.int64), layer + rank, dart | U64(1)))
        state = mix(dart)
    place, rank, dart = map(np.concatenate, zip(*found))
    latest_first = np.argsort(-rank)
    out = np.zeros(rows * size, dtype=np.uint64)
    out[place[latest_first]] = dart[latest_first]  # the last write, the earliest dart, stays
    return out.reshape(rows, size)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in parts(batch.column(1)):
            words = find_words(texts)
            n = len(texts)
            count = np.bincount(words.row, minlength=n)
            end = np.cumsum(count)
            whole = mix(Sums(words.hash, WORDS).run(end - count, end))
            dart = signatures(occurrences(*shingles(words, 5)), n)
            bands = dart.reshape(n, -1, BAND)
            key = np.zeros(bands.shape[:2], dtype=np.uint64)
            for i in range(BAND):
                key = mix(key * U64(31) + bands[:, :, i])
            key = mix(key + np.arange(key.shape[1], dtype=np.uint64))
            has = np.flatnonzero(count)
            flat = pa.array(key[has].reshape(-1).view(np.int64))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(has) + 1, dtype=np.int32) * key.shape[1]), flat)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, n).take(pa.array(has)), pa.array(whole[has].view(np.int64)),
                 pa.array(count[has]), lists], names=["id", "words_hash", "n_words", "bands"])


def _similar(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose texts, the last two columns, reach the threshold of weighted similarity."""
    for batch in batches:
        *columns, text_a, text_b = batch.columns
        for first, left in parts(text_a):
            n = len(left)
            a = occurrences(*shingles(find_words(left), 5))
            b = [occurrences(*_shifted(shingles(find_words(part), 5), at))
                 for at, part in parts(text_b.slice(first, n))]
            b = np.concatenate(b)
            both = np.sort(np.concatenate((a, b)))
            shared = both[1:][both[1:] == both[:-1]]
            count = lambda x: np.bincount((x >> U64(SHINGLE_BITS)).astype(np.int64), minlength=n)
            common = count(shared)
            keep = np.flatnonzero(common >= threshold * (count(a) + count(b) - common))
            yield pa.RecordBatch.from_arrays(
                [x.slice(first, n).take(pa.array(keep)) for x in columns], names=batch.schema.names[:-2])


def _shifted(found, by):
    row, shingle = found
    return row + by, shingle


def _verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The rows of ``pairs`` (a, b and other columns) whose texts are similar."""
    first = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    full = first.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return full.select(*pairs.columns, "text_a", "text_b").mapInArrow(
        lambda batches: _similar(batches, threshold), pairs.schema)


def _leaders(bands: DataFrame) -> DataFrame:
    """Pairs of each text and the leaders of its bands (id, band, size).

    A band's leaders are the text with the most company over all its own bands (in a
    family of copies, the one that the others derive from), the one with the smallest id
    and one chosen by hash. All three are aggregates, combined before the shuffle.
    """
    company = bands.groupBy("id").agg(F.sum("size").alias("company"))
    ranked = bands.join(company, "id")
    chosen = ranked.groupBy("band").agg(
        F.max(F.struct("company", (-F.col("id")).alias("minus_id"))).alias("central"), F.min("id").alias("first"),
        F.min(F.struct(F.xxhash64("id", "band").alias("h"), "id")).alias("random"))
    chosen = chosen.select("band", F.array(-F.col("central.minus_id"), "first", "random.id").alias("leaders"))
    pairs = bands.join(chosen, "band").select("id", F.explode("leaders").alias("leader")).where("id != leader")
    return pairs.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in parts(batch.column(0)):
            units = occurrences(*shingles(find_words(texts), 5)) & _ELEMENT
            yield pa.RecordBatch.from_arrays([pa.array(units.view(np.int64))], names=["unit"])


def _common_units(texts: DataFrame, most_texts: int = 100_000, least: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Units that ``least`` texts or more of a sample have, sorted, and how many have them."""
    share = min(1.0, most_texts / max(1, texts.count()))
    sample = texts.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    found = sample.select("text").mapInArrow(_units, "unit long").groupBy("unit").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).toPandas().sort_values("unit")
    return found["unit"].to_numpy(np.uint64), found["n"].to_numpy(np.int64)


def _rarest(batches: Iterator[pa.RecordBatch], threshold: float,
            common: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The rarest units of each text, as many as a similar text can lack and one more.

    ``n`` is the text's number of units, ``left`` how many of them are as common as this one or more.
    All texts order units alike; how well the order tells rare ones changes the work, not the result.
    """
    known, often = np.append(common[0], ~U64(0)), np.append(common[1], 0)
    for batch in batches:
        for at, texts in parts(batch.column(batch.num_columns - 1)):
            units = occurrences(*shingles(find_words(texts), 5))
            row, unit = (units >> U64(SHINGLE_BITS)).astype(np.int64), units & _ELEMENT
            place = np.searchsorted(known, unit)
            order = np.lexsort((unit, np.where(known[place] == unit, often[place], 0), row))
            row, unit = row[order], unit[order]
            count = np.bincount(row, minlength=len(texts))
            left = np.cumsum(count)[row] - np.arange(len(row))
            use = left >= threshold * count[row] - 1e-6
            row, unit, left = row[use], unit[use], left[use]
            yield pa.RecordBatch.from_arrays(
                [*(x.take(pa.array(at + row)) for x in batch.columns[:-1]), pa.array(unit.view(np.int64)),
                 pa.array(count[row]), pa.array(left)], names=[*batch.schema.names[:-1], "unit", "n", "left"])


def _across_classes(bands: DataFrame, classes: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b, class_a, class_b) of texts in different classes that may be similar, from bands with several classes.

    For texts of n and m units, n <= m, to be similar, their first common unit must have
    ``threshold / (1 + threshold) * (n + m)`` units left in both. In the shorter text that
    leaves fewer units to look at than in the longer one. Most texts of a unit can belong to
    one large class; they meet only the others.
    """
    placed = bands.where("size > 2").join(classes, "id", "left").withColumn("class_id", F.coalesce("class_id", "id"))
    several = placed.groupBy("band").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low < high")
    members = stored(placed.join(several, "band").select("id", "class_id").distinct(), "undecided")
    sizes = members.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    members = members.join(sizes, "class_id").join(texts, "id").select("id", "class_id", "class_size", "text")
    common = _common_units(members.select("id", "text"))
    units = stored(members.mapInArrow(
        lambda batches: _rarest(batches, threshold, common),
        "id long, class_id long, class_size long, unit long, n long, left long"), "rare-units")
    shared = units.groupBy("unit").agg(
        F.min("class_id").alias("low"), F.max("class_id").alias("high"),
        F.max(F.struct("class_size", "class_id")).alias("main")).where("low < high")
    units = stored(units.join(shared.select("unit", F.col("main.class_id").alias("main")), "unit").select(
        "unit", "id", "class_id", "n", "left", (F.col("class_id") == F.col("main")).alias("in_main")), "shared-units")

    part = threshold / (1 + threshold)
    short = units.where(F.col("left") >= 2 * part * F.col("n") - 1e-6).alias("s")
    long = units.alias("l")
    fits = (F.col("s.unit") == F.col("l.unit")) & (F.col("s.class_id") != F.col("l.class_id")) \
        & (F.struct("s.n", "s.id") < F.struct("l.n", "l.id")) \
        & (F.least("s.left", "l.left") >= part * (F.col("s.n") + F.col("l.n")) - 1e-6)
    pairs = short.where("NOT in_main").join(long, fits).union(short.where("in_main").join(long.where("NOT in_main"), fits))
    return pairs.select(F.col("s.id").alias("a"), F.col("l.id").alias("b"), F.col("s.class_id").alias("class_a"),
                        F.col("l.class_id").alias("class_b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = 0.8) -> DataFrame:
    """The class of near-duplicates that each document belongs to.

    Returns ``id_col`` and ``class_id``, one row per input row; ``class_id`` is the
    smallest id of the class. Texts are compared by runs of five words, case and
    punctuation included; a shorter text is one run. Texts that differ only in white
    space are copies. A null text or one without words is alone in its class. Null ids
    are kept, with a null class. Rows that repeat an id are one document of several
    texts: they get one class. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    signed = stored(texts.mapInArrow(_sign, "id long, words_hash long, n_words long, bands array<long>"), "signatures")
    copies = signed.groupBy("words_hash", "n_words").agg(F.min("id").alias("copy_of"))
    alone = signed.join(copies, ["words_hash", "n_words"])
    alone = stored(alone.select("id", "copy_of", F.when(F.col("id") == F.col("copy_of"), F.col("bands")).alias("bands")),
                   "copies")
    bands = alone.where("bands is not null").select("id", F.explode("bands").alias("band")).distinct()
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    bands = stored(bands.join(shared, "band"), "shared-bands")
    links = _verified(_leaders(bands), texts, threshold)
    links = links.union(alone.where("id != copy_of").select(F.col("copy_of").alias("a"), F.col("id").alias("b")))
    classes = components(links)
    more = _verified(_across_classes(bands, classes, texts, threshold), texts, threshold)
    merged = components(more.select(F.col("class_a").alias("a"), F.col("class_b").alias("b")))
    merged = merged.select(F.col("id").alias("part"), F.col("class_id").alias("whole"))
    # A text that had no link so far is a class of its own and only named in the merged ones.
    classes = classes.join(merged, F.col("class_id") == F.col("part"), "left").select(
        "id", F.coalesce("whole", "class_id").alias("class_id")).union(
        merged.join(classes, F.col("part") == F.col("id"), "left_anti").select("part", "whole"))
    out = docs.select(F.col(id_col).alias(id_col)).join(classes.withColumnRenamed("id", id_col), id_col, "left")
    return out.select(id_col, F.coalesce("class_id", id_col).alias("class_id"))
