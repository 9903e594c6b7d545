"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored


def _attach(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link every neighbour of a node (or only the larger or the smaller ones) to the smallest of them all."""
    if larger_only:
        sides = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = sides.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = sides.join(lowest, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("m").alias("a"), "b")
    else:
        moved = joined.select(F.col("m").alias("a"), "b").union(lowest.select(F.col("m").alias("a"), F.col("a").alias("b")))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(id, class_id)`` for every node of ``links`` (a, b); the class is its smallest id.

    Alternates two steps until nothing changes: every node passes its larger neighbours,
    then its smaller ones, to the smallest node it knows. Both use a minimum, combined
    before the shuffle, and a join that splits a node with very many links. The links
    never outnumber the input's, and long chains halve with each round.
    """
    links = links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == before:
            return links.select(F.col("b").alias("id"), F.col("a").alias("class_id")).union(
                links.select(F.col("a").alias("id"), F.col("a").alias("class_id")).distinct())
        before = found
        links = stored(_attach(_attach(links, True), False), "links")
