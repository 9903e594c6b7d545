"""Groups of similar entries, and days that are unlike all others."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import CATEGORIES
from ledgerlens.operators.timeseries import daily_rollup

TREES, TREE_ROWS, POOL_ROWS = 100, 256, 25_600
TASK_ROWS = 1_000_000


def in_shares(rows: DataFrame, count: int, most: int) -> DataFrame:
    """Deal ``count`` rows so that a task gets about ``most`` of them, in the same order each time; fewer stay as they are."""
    if count <= most:
        return rows
    return rows.repartition(-(-count // most), *rows.columns).sortWithinPartitions(*rows.columns)


def cluster_transactions(ledger: DataFrame, clusters: int = 8, seed: int = 1) -> DataFrame:
    """The cluster of every entry, by k-means over the logarithms of its four amounts (null as 0).

    Clusters are numbered from the cheapest to the dearest, and ``typical_*`` has the amounts at a cluster's
    centre. Entries with equal amounts are in one cluster. There may be fewer clusters than asked for,
    if there are fewer different entries. The points are read again in each step of k-means, so a task gets
    about ``TASK_ROWS`` of them, however large the ledger's files are.
    """
    logs = [F.log1p(F.coalesce(c, F.lit(0)).cast("double")).alias(f"_{c}") for c in CATEGORIES]
    rows = ledger.select("account_id", "entry_id", *logs)
    points = VectorAssembler(inputCols=[f"_{c}" for c in CATEGORIES], outputCol="point")
    count = rows.count()
    if not count:
        typical = ", ".join(f"typical_{c} double" for c in CATEGORIES)
        return ledger.sparkSession.createDataFrame([], f"account_id long, entry_id long, cluster int, {typical}")
    model = KMeans(k=clusters, seed=seed, featuresCol="point", predictionCol="found").fit(points.transform(in_shares(rows, count, TASK_ROWS)))
    centres = np.expm1(np.array(model.clusterCenters()))
    order = np.argsort(centres.sum(axis=1), kind="stable")
    number = F.array(*[F.lit(int(i)) for i in np.argsort(order)])
    typical = [F.get(F.array(*[F.lit(float(x)) for x in column]), "found").alias(f"typical_{c}") for c, column in zip(CATEGORIES, centres.T)]
    return model.transform(points.transform(rows)).select("account_id", "entry_id", F.get(number, "found").alias("cluster"), *typical)


def average_depth(n: np.ndarray | int) -> np.ndarray:
    """The mean depth at which a random tree separates one of ``n`` rows from the others."""
    n = np.maximum(np.asarray(n, dtype=float), 1.0)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, n - 1)


def _grow(rows: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one tree: each splits its rows at a random place of a random column, until they are alone or deep down."""
    tree, points = int(rows["tree"].iloc[0]), np.array(rows.sort_values("draw")["point"].tolist())
    rng, limit = np.random.default_rng(tree), int(np.ceil(np.log2(max(len(points), 2))))
    nodes, open_ = [], [(np.arange(len(points)), 0, -1)]
    while open_:
        own, depth, parent = open_.pop()
        node = len(nodes)
        if parent >= 0 and nodes[parent][2] is None:
            nodes[parent][2] = node
        elif parent >= 0:
            nodes[parent][3] = node
        low, high = points[own].min(axis=0), points[own].max(axis=0)
        split = np.flatnonzero(high > low)
        if depth == limit or not len(split):
            nodes.append([-1, 0.0, node, node, depth + float(average_depth(len(own)))])
            continue
        column = int(rng.choice(split))
        at = float(rng.uniform(low[column], high[column]))
        nodes.append([column, at, None, None, 0.0])
        below = points[own, column] <= at
        open_ += [(own[~below], depth + 1, node), (own[below], depth + 1, node)]
    return pd.DataFrame(nodes, columns=["column", "at", "below", "above", "depth"]).assign(tree=tree, node=range(len(nodes)))


def isolation_forest(rows: DataFrame, point: str, key: list[str], trees: int = TREES) -> DataFrame:
    """Add ``score`` to ``rows``: from 0 to 1, above 0.5 for those that random splits soon tell from all others.

    ``point`` names an array of numbers, the same number in each row. The forest is grown on a sample of at most
    ``POOL_ROWS`` rows, chosen by a hash of the ``key`` columns, from which each tree draws ``TREE_ROWS``; the trees
    grow side by side, and every row is scored. The forest has at most 512 nodes a tree, so each task can hold it.
    """
    draw = F.xxhash64(*key)
    pool = rows.select(F.col(point).alias("point"), draw.alias("draw")).orderBy("draw").limit(POOL_ROWS)
    each = pool.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))).withColumn("draw", F.xxhash64("draw", "tree"))
    drawn = each.withColumn("n", F.row_number().over(Window.partitionBy("tree").orderBy("draw"))).where(F.col("n") <= TREE_ROWS)
    nodes = drawn.groupBy("tree").applyInPandas(
        _grow, "column int, at double, below int, above int, depth double, tree int, node int").toPandas()
    nodes = nodes.sort_values(["tree", "node"])
    forest = [tuple(own[name].to_numpy() for name in ("column", "at", "below", "above", "depth")) for _, own in nodes.groupby("tree")]
    usual = float(average_depth(drawn.where("tree = 0").count()))

    @F.pandas_udf("double")
    def score(points: pd.Series) -> pd.Series:
        values = np.array(points.tolist()).reshape(len(points), -1)
        depths, every = np.zeros(len(values)), np.arange(len(values))
        for column, at, below, above, depth in forest:
            node = np.zeros(len(values), dtype=np.int64)
            while (column[node] >= 0).any():  # leaves lead to themselves
                node = np.where(values[every, column[node]] <= at[node], below[node], above[node])
            depths += depth[node]
        return pd.Series(2.0 ** (-depths / len(forest) / max(usual, 1e-9)))

    return rows.withColumn("score", score(point))


def unusual_days(ledger: DataFrame, keys=("account_id",)) -> DataFrame:
    """Score each day with entries by how unlike other days it is, beside its z-score.

    A day is described by its number of entries and its four category sums, each relative to the account's mean
    day, so that accounts of any size compare. Unlike a z-score this also finds a usual total that is spent
    in an unusual way.
    """
    daily = daily_rollup(ledger, keys)
    account = Window.partitionBy(*keys)
    mean = F.avg(F.col("total").cast("double")).over(account)
    parts = [F.log1p(F.col(c).cast("double") / F.greatest(F.col("_mean"), F.lit(1.0))) for c in CATEGORIES]
    entries = F.log1p(F.col("entries") / F.avg("entries").over(account))
    described = daily.withColumn("_mean", mean).withColumn("_entries", entries).withColumn("_point", F.array(*parts, "_entries"))
    days = described.select(*keys, "expense_date", "entries", "total", "_point")
    return isolation_forest(days, "_point", [*keys, "expense_date"]).drop("_point")
