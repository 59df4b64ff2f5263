"""The permutation index against comparing all vectors."""

import os

import numpy as np
import pytest

from solweave.llm import neighbours


def plain(rows, k):
    usable = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v) and len(v) == 4}
    return {q: sorted((float(np.sqrt(((usable[q] - v) ** 2).sum())), i) for i, v in usable.items() if i != q)[:k]
            for q in usable if q % 5 == 0}


@pytest.mark.parametrize("shard_rows,query_rows", [(10**6, 10**6), (9, 3)])
def test_small_odd_table_is_exact(spark, monkeypatch, shard_rows, query_rows):
    """Tables below the least number compared have exact results."""
    monkeypatch.setattr(neighbours, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", query_rows)
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-2, 3, 4).astype(float).tolist()) for i in range(90)]
    rows += [(i, [1.0, 1.0, 0.5, 0.0]) for i in range(100, 140)]  # one very common vector
    rows += [(200, None), (205, [0.0] * 4), (210, [1.0, None, 0.0, 0.0]), (215, [float("nan")] * 4),
             (220, [float("inf"), 1.0, 0.0, 0.0]), (225, []), (230, [1.0, 2.0])]
    df = spark.createDataFrame([(i, v, 0.5) for i, v in rows], "vec_id long, embedding array<float>, score double")
    got: dict = {}
    for r in neighbours.nearest(df, "vec_id % 5 = 0", 6).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert got == plain(rows, 6)
    twice = neighbours.nearest(df.union(df), "vec_id % 5 = 0", 6)
    assert sorted((r.query_id, r.rank, r.vec_id) for r in twice.collect()) == sorted(
        (q, k + 1, i) for q, found in got.items() for k, (_, i) in enumerate(found))
    assert neighbours.nearest(df.limit(0), "true").count() == 0
    assert neighbours.nearest(df.limit(1), "true").count() == 0


def test_recall(spark):
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    rows = df.where("embedding is not null").toPandas()
    v, ids = np.stack(rows["embedding"]).astype(float), rows["vec_id"].to_numpy()
    found: dict = {}
    for r in neighbours.nearest(df, "vec_id % 100 = 0").collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = total = 0
    for q in np.flatnonzero(ids % 100 == 0):
        distance = ((v - v[q]) ** 2).sum(axis=1)
        distance[q] = np.inf
        want = set(ids[np.lexsort((ids, distance))[:10]].tolist())
        hits, total = hits + len(want & found[int(ids[q])]), total + len(want)
    assert total and hits / total >= 0.9
    print("recall", hits / total)
