"""Whitened embeddings against plain linear algebra."""

from fractions import Fraction

import numpy as np
import pytest

from solweave.llm import whitening


@pytest.mark.parametrize("size", [1.0, 1e9])
def test_equals_plain_covariance(spark, size):
    """Also for entries whose squares take more than 64 bits."""
    rng = np.random.default_rng(4)
    v = rng.normal(size=(80, 6)) @ rng.normal(size=(6, 6)) * size
    v = np.concatenate([v, v[:20], v[:1].repeat(30, axis=0)])  # copies count once in the fit
    odd = [None, [], [1.0, None] * 3, [float("nan")] * 6, [float("-inf")] * 6, [1.0]]
    rows = [(i, x.tolist(), 0) for i, x in enumerate(v)] + [(i + 900, x, 0) for i, x in enumerate(odd)]
    got = whitening.whitened(spark.createDataFrame(rows, "vec_id long, embedding array<double>, x int").repartition(3), components=4).toPandas()
    x = np.floor(64 * v) + 1_000_000
    distinct = np.unique(x, axis=0)
    variances, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    want = (x - distinct.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    found = got.pivot(index="vec_id", columns="component", values="whitened")
    assert found.index.tolist() == list(range(len(v)))
    assert np.allclose(np.abs(found.to_numpy()), np.abs(want), atol=1e-6)
    n, total = len(distinct), [int(s) for s in sum(distinct.astype(object))]
    exact = {i: sum((n * int(a) - s) ** 2 for a, s in zip(row, total)) for i, row in enumerate(x)}
    assert {int(r.vec_id): int(r.deviation) for r in got.itertuples()} == exact
    assert set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    assert np.allclose(got["explained"][:4], variances[::-1][:4] / variances.sum())


def test_covariance_is_exact_before_it_is_rounded(spark):
    x = [[1_000_000, 1_000_003], [1_000_001, 1_000_001], [1_000_005, 999_999]]
    model = whitening.fit(spark.createDataFrame([(r,) for r in x], "x array<long>"), 2)
    mean = [Fraction(sum(c), 3) for c in zip(*x)]
    trace = sum((r[i] - mean[i]) ** 2 for r in x for i in (0, 1)) / 3
    assert model.total_variance == pytest.approx(float(trace), rel=1e-15)


def test_too_little_to_whiten(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whitened(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whitened(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(5)], schema)
    assert {r.component for r in whitening.whitened(line).collect()} == {1}
