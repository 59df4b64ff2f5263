"""Approximate nearest neighbours by a permutation index.

A vector is represented by its nearest pivots in order of distance.  Each
pivot's inverted file lists the vectors that hold it, with its rank there.  A
query adds up, over the files of its own pivots, how well the ranks agree (the
footrule distance, in which a pivot that only one side holds stands one rank
past the last on the other); the best of that ranking are compared exactly.

The index is dealt into shards of bounded size and the queries into blocks;
every block visits every shard, and the nearest of all shards are merged.
Equal vectors are indexed once, with the few smallest ids that can be needed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Pivots are this many distinct vectors, chosen by hash: the only sample taken.
PIVOTS = 256
#: Nearest pivots that represent a vector.
HELD = 64
#: Share of a shard's vectors that is compared exactly, and the least number.
COMPARED, COMPARED_LEAST = 0.15, 400
SHARD_ROWS, QUERY_ROWS = 16_384, 4096


def nearest(vectors: DataFrame, queries: str, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row of ``vectors``
    (``vec_id``, ``embedding``) that meets the SQL condition ``queries``, the
    ``k`` nearest other rows by Euclidean distance in double precision.  Equal
    distances are ranked by ``vec_id``.

    Vectors that are null, all zero, or hold null or non-finite values take no
    part, nor do those whose length is not the most common one.  Repeated rows
    count once.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("v")).where(
        "vec_id is not null and forall(v, x -> x is not null and abs(x) < float('inf')) and exists(v, x -> x != 0)")
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1)
    width = next((r.n for r in length.collect()), 0)
    rows = rows.where(F.size("v") == width).distinct()
    # A query needs at most k ids of one vector, and one more if it is among them.
    place = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    distinct = rows.withColumn("_place", place).where(F.col("_place") <= k + 1).groupBy("v").agg(
        F.array_sort(F.collect_set("vec_id")).alias("ids"))
    sample = distinct.orderBy(F.xxhash64("v"), "v").limit(PIVOTS).collect()
    pivots = np.array([r.v for r in sample], np.float32).reshape(len(sample), width)
    asked = rows.where(queries)
    n_shards = -(-distinct.count() // SHARD_ROWS) or 1
    n_blocks = -(-asked.count() // QUERY_ROWS) or 1
    shard, block = F.pmod(F.xxhash64("v"), F.lit(n_shards)), F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = distinct.select(shard.cast("int").alias("shard"), every(n_blocks).alias("block"), "v", "ids")
    asked = asked.select(every(n_shards).alias("shard"), block.cast("int").alias("block"), "vec_id", "v")

    def run(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = search(stacked(own["v"], width), own["ids"].tolist(), stacked(asked["v"], width),
                       asked["vec_id"].tolist(), pivots, k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = index.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(
        run, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def stacked(vectors: pd.Series, width: int) -> np.ndarray:
    return np.stack(vectors.tolist()) if len(vectors) else np.zeros((0, width), np.float32)


def held_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The nearest pivots of each vector, nearest first."""
    distance = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T  # but for a term that all pivots share
    return np.argsort(distance, axis=1, kind="stable")[:, :HELD]


def search(vectors: np.ndarray, ids: list, queries: np.ndarray, query_ids: list, pivots: np.ndarray, k: int) -> list[tuple]:
    """``(query_id, vec_id, distance)`` of the nearest found in one shard."""
    if not len(vectors) or not len(queries):
        return []
    held = held_pivots(vectors, pivots)
    depth = held.shape[1]
    order = np.argsort(held, axis=None, kind="stable")
    owner, rank = np.divmod(order, depth)
    bounds = np.searchsorted(held.ravel()[order], np.arange(len(pivots) + 1))
    files = [(owner[a:b], rank[a:b]) for a, b in zip(bounds, bounds[1:])]
    n_compared = min(len(vectors), max(COMPARED_LEAST, int(COMPARED * len(vectors))))
    exact, out = vectors.astype(np.float64), []
    for query_id, query, own in zip(query_ids, queries.astype(np.float64), held_pivots(queries, pivots)):
        agreement = np.zeros(len(vectors), np.int32)
        for place, pivot in enumerate(own):
            owners, ranks = files[pivot]
            # What the footrule distance is less than without this pivot in common, halved.
            agreement[owners] += depth - np.maximum(ranks, place)
        best = np.argpartition(-agreement, n_compared - 1)[:n_compared]
        distance = np.sqrt(((exact[best] - query) ** 2).sum(axis=1))
        found = []
        # Enough vectors to fill k places even if one holds only the query itself, and all ties.
        limit = np.sort(distance)[min(k, len(distance) - 1)]
        for at in np.flatnonzero(distance <= limit):
            found += [(float(distance[at]), int(i)) for i in ids[best[at]] if i != query_id]
        out += [(query_id, i, d) for d, i in sorted(found)[:k]]
    return out
