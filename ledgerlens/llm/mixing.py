"""Mixing sources to target weights by balanced sampling.

Every document of a source is wanted equally often, target over size times. The whole part
is taken for certain; for the fraction, the cube method moves the inclusion probabilities
of all documents to 0 or 1 while the expected words and documents stay as they are. Blocks of
a source are balanced side by side. Each leaves two undecided documents at most, which are
balanced together in the same way, until one or two a source remain for the landing.
"""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored, unused_name, word_count

BLOCK = 50_000
TINY = 1e-9


def _step(sizes: list[float], chances: list[float], rng: random.Random) -> None:
    """Move three chances along the direction that keeps their sum and their expected size, until one is 0 or 1."""
    a, b, c = sizes
    way = (b - c, c - a, a - b) if not a == b == c else (1.0, -1.0, 0.0)
    ahead = min((1 - p if u > 0 else p) / abs(u) for p, u in zip(chances, way) if u)
    back = min((p if u > 0 else 1 - p) / abs(u) for p, u in zip(chances, way) if u)
    move = ahead if rng.random() * (ahead + back) < back else -back
    for i, u in enumerate(way):
        p = chances[i] + move * u
        chances[i] = 0.0 if p < TINY else 1.0 if p > 1 - TINY else p


def _settle_long(sizes: np.ndarray, chances: np.ndarray, rng: random.Random, share: float = 0.01) -> None:
    """Settle the documents that hold over ``share`` of the expected words, each against all others at once."""
    for long in np.argsort(-sizes, kind="stable"):
        while TINY < chances[long] < 1 - TINY and sizes[long] > share * (sizes @ chances):
            rest = np.flatnonzero((chances > TINY) & (chances < 1 - TINY) & (np.arange(len(sizes)) != long))
            s = sizes[rest]
            if len(rest) < 3 or s.min() == s.max():
                return
            sums = np.array([[len(s), s.sum()], [s.sum(), s @ s]])
            even, by_size = np.linalg.solve(sums, [-1.0, -sizes[long]])
            units, way = np.append(rest, long), np.append(even + by_size * s, 1.0)
            now, moving = chances[units], np.abs(way) > 1e-15
            ahead = np.where(way > 0, 1 - now, now)[moving] / np.abs(way[moving])
            back = np.where(way > 0, now, 1 - now)[moving] / np.abs(way[moving])
            ahead, back = ahead.min(), back.min()
            now = now + (ahead if rng.random() * (ahead + back) < back else -back) * way
            chances[units] = np.where(now < TINY, 0.0, np.where(now > 1 - TINY, 1.0, now))


def balance(sizes: list[int], chances: list[float], seed: int, land: bool) -> list[float]:
    """Chances after balancing: 0 or 1, but for two at most; these too are settled with ``land``."""
    rng, moved = random.Random(seed), np.array(chances, dtype=float)
    _settle_long(np.array(sizes, dtype=float), moved, rng)
    out = moved.tolist()
    active: list[int] = []
    for i, p in enumerate(out):
        if TINY <= p <= 1 - TINY:
            active.append(i)
        else:
            out[i] = float(round(p))
        while len(active) == 3:
            now = [out[k] for k in active]
            _step([float(sizes[k]) for k in active], now, rng)
            for k, p in zip(active, now):
                out[k] = p
            active = [k for k in active if 0 < out[k] < 1]
    if land and active:
        choices = [[(n >> k) & 1 for k in range(len(active))] for n in range(2 ** len(active))]
        off = lambda c: (abs(sum(sizes[k] * (x - out[k]) for k, x in zip(active, c))), abs(sum(c) - sum(out[k] for k in active)))
        for k, x in zip(active, min(choices, key=off)):
            out[k] = float(x)
    return out


def _balancer(land: bool):
    """Balance one block by size class, longest first, so that those left undecided are short.

    A class spans a factor of two and is shuffled: a long document is only settled by others that differ in size.
    """
    def decide(rows: pd.DataFrame) -> pd.DataFrame:
        order = {"_class": -np.frexp(rows["size"])[1], "_hash": pd.util.hash_array(rows["id"].to_numpy())}
        rows = rows.assign(**order).sort_values([*order, "id", "size"]).drop(columns=[*order])
        rows["chance"] = balance(rows["size"].tolist(), rows["chance"].tolist(), int(rows["block"].iloc[0]), land)
        return rows
    return decide


def source_targets(sources: DataFrame, max_repeat: float) -> DataFrame:
    """Add ``target`` to (source, weight, source_size): shares of the total by weight, capped at ``max_repeat`` sizes.

    What a cap cuts off is shared again by weight. The common level of the sources below
    their caps is the highest that a source reaches when those with tighter caps are full.
    """
    cap = F.col("source_size") * max_repeat
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(Window.partitionBy()) - full) / F.sum("weight").over(
        order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return sources.withColumn("_level", level).withColumn("_level", F.max("_level").over(Window.partitionBy())) \
        .withColumn("target", F.least(cap.cast("double"), F.col("_level") * F.col("weight"))).drop("_level")


def weights_in_turn(sources: DataFrame, weights=(1, 2, 3)) -> DataFrame:
    """Give the sources, by code point with null last, the ``weights`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place % len(weights)).cast("double"))


def mixture(docs: DataFrame, weights=(1, 2, 3), max_repeat: int = 3, id_col: str = "doc_id",
            text_col: str = "text", source_col: str = "source", block: int = BLOCK,
            row_col: str | None = None) -> DataFrame:
    """How often the mix takes each document, so that each source's words come near its target.

    ``weights`` are given to the sources in turn, or come as a DataFrame (source, weight)
    of positive weights; a source it lacks isn't taken. The targets add up to all words; none exceeds
    ``max_repeat`` times its source's words, and no document is taken more often.

    Returns ``id_col``, ``source``, ``size`` in words, ``source_size``, ``target`` and
    ``copies``, one row per input row, and ``row_col`` if one is named: a long that tells rows
    with equal or null ids apart and has no part in the choice. A null source is a source. A null text has size 0.
    Reruns over the same rows agree, however these are stored; of equal rows with one id it may be either
    that is taken once more. Other columns are ignored.
    """
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                               word_count(F.col(text_col)).alias("size"),
                               (F.col(row_col) if row_col else F.lit(0)).cast("long").alias("row")), "document-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    if isinstance(weights, DataFrame):
        given = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
        totals = totals.join(given, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    else:
        totals = weights_in_turn(totals, weights)
    totals = stored(source_targets(totals, max_repeat), "source-targets")

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    shares = totals.select(F.col("source").alias("_source"), rate.alias("rate"),
                           F.ceil(F.col("n") / block).alias("blocks"))
    # A null among numbers would turn a block's ids into floating-point ones, so these travel as 0.
    sizes = sizes.withColumns({"id": F.coalesce("id", F.lit("0").cast(sizes.schema["id"].dataType)), "known": F.col("id").isNotNull()})
    units = sizes.join(shares, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "id", "known", "source", "size", "row", F.coalesce(F.floor(F.col("rate") + TINY), F.lit(0)).alias("copies"),
        F.coalesce(F.greatest(F.col("rate") - F.floor(F.col("rate") + TINY), F.lit(0.0)), F.lit(0.0)).alias("chance"),
        F.pmod(F.xxhash64("id", "size"), F.coalesce("blocks", F.lit(1))).alias("block"))
    blocks = totals.agg(F.max(F.ceil(F.col("n") / block))).first()[0] or 1

    schema = "id {}, known boolean, source string, size long, row long, copies long, chance double, block long".format(
        sizes.schema["id"].dataType.simpleString())
    settled = None
    while True:
        land = blocks == 1

        balanced = units.groupBy("source", "block").applyInPandas(_balancer(land), schema)
        if not land:
            balanced = stored(balanced, "balanced-blocks")
        done = balanced if land else balanced.where("chance IN (0, 1)")
        settled = done if settled is None else settled.unionByName(done)
        if land:
            break
        blocks = -(-2 * blocks // block)
        units = balanced.where("chance NOT IN (0, 1)").withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    own = totals.select(F.col("source").alias("_source"), "source_size", "target")
    return settled.join(own, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        F.when(F.col("known"), F.col("id")).alias(id_col), "source", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"), (F.col("copies") + F.col("chance").cast("long")).alias("copies"),
        *([F.col("row").alias(row_col)] if row_col else []))


def mixed_documents(docs: DataFrame, counts: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents, each as often as ``counts`` says; ``id_col`` must be unique and not null in both."""
    copies = unused_name(docs, "_copies")
    often = counts.where("copies > 0").select(F.col(id_col), F.col("copies").cast("int").alias(copies))
    return docs.join(often, id_col).withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)
