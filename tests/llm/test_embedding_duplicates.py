"""Links between embeddings against comparing all of them."""

import numpy as np
import pytest

from solweave.llm import embedding_duplicates


def plain(rows, similarity):
    """(links, smallest reachable id) of every row."""
    rows = [(i, None if v is None or None in v or not np.isfinite(v).all() or not any(v) else np.array(v, float), label) for i, v, label in rows]
    linked = [[b for b, (_, w, other) in enumerate(rows) if b != a and v is not None and w is not None and label == other is not None
               and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= similarity] for a, (_, v, label) in enumerate(rows)]
    least = [i for i, _, _ in rows]
    for _ in rows:
        least = [min([least[a], *(least[b] for b in near)]) for a, near in enumerate(linked)]
    return sorted((i, len(near), c, i == c) for (i, _, _), near, c in zip(rows, linked, least))


@pytest.fixture
def rows():
    rng = np.random.default_rng(2)

    def near(v, distance):
        return (v + distance * rng.normal(size=len(v)) / np.sqrt(len(v))).tolist()

    middle, chain = rng.normal(size=16), np.eye(16)[0]
    out = [rng.normal(size=16).tolist() for _ in range(150)]
    out += [near(middle / np.linalg.norm(middle), d) for d in np.linspace(0, 0.6, 200)]  # a crowd with a wide border
    for _ in range(12):  # each is near the next, the ends are far apart
        chain = np.array(near(chain, 0.3))
        out.append(chain.tolist())
    out += [[3.0, 4.0] + [0.0] * 14] * 30 + [[30.0, 40.0] + [-0.0] * 14] * 3  # copies, also of another length
    labelled = [(i + 10, v, (1, 1, 2)[i % 3]) for i, v in enumerate(out)]
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16, [3.0, 4.0], [30.0, 40.0], [1e30] * 16]
    return labelled + [(i + 1000, v, 1) for i, v in enumerate(odd)] + [(i + 2000, v, None) for i, v in enumerate(out[-3:])]


@pytest.mark.parametrize("cell_rows,block_rows,crowd_share", [(512, 2048, 1 / 256), (40, 7, 1 / 20), (60, 5, 2)])
def test_equals_comparing_all(spark, monkeypatch, rows, cell_rows, block_rows, crowd_share):
    """In one cell or many, with crowds or without."""
    monkeypatch.setattr(embedding_duplicates, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(embedding_duplicates, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(embedding_duplicates, "CROWD_SHARE", crowd_share)
    monkeypatch.setattr(embedding_duplicates, "JOINED", 12)  # so few that all pairs meet
    df = spark.createDataFrame([(*r, 7, "?") for r in rows], "vec_id long, embedding array<double>, label int, key int, home string")
    got = embedding_duplicates.near_duplicates(df, 0.93)
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, 0.93)


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0], 0), (1, [1.0, 2.0], 0), (None, [1.0, 2.0], 0)], "vec_id long, embedding array<float>, label int")
    assert sorted(map(tuple, embedding_duplicates.near_duplicates(df).collect()), key=str) == [
        (1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False)]
    assert embedding_duplicates.near_duplicates(df.limit(0)).count() == 0
