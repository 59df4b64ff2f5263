"""Whitening of embeddings by covariances from polarisation.

Entries are scaled to whole numbers, so everything up to the covariance matrix
is exact.  For two dimensions the sum of squares of ``a + b``, less those of
``a`` and of ``b``, is twice their sum of products: it is enough to add up the
squares of every dimension and of every sum of two dimensions.  Values are
centred at the whole number next to their mean before they are squared, and
what is left of the mean is taken off as an exact fraction.

Only these sums, one for each pair of dimensions, and the matrix made of them
come to the driver.  Equal vectors count once in the fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solweave.llm.working import stored

#: Entries become ``floor(SCALE * entry) + OFFSET``.
SCALE, OFFSET = 64, 1_000_000
#: Entries from here on would not stay exact as scaled numbers.
TOO_LARGE = 2.0**40
#: Components with a smaller share of the largest variance hold rounding errors only.
LEAST_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors were fitted; per dimension ``centre`` is the whole number
    next to the mean and ``rest`` the sum of what the values differ from it.
    Rows of ``components`` belong to the falling ``variances``."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def project(self, x: np.ndarray) -> np.ndarray:
        """Scaled vectors as coordinates of unit variance."""
        centred = (x - self.centre).astype(float) - self.rest.astype(float) / self.n
        return centred @ self.components.T / np.sqrt(self.variances)


def scaled(vectors: DataFrame) -> DataFrame:
    """``(vec_id, x)`` with the scaled entries of every usable row.  Rows take
    no part if their ``embedding`` is null or empty, holds null, non-finite or
    huge entries, or has not the most common length."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(
        F.expr(f"size(v) > 0 and forall(v, c -> c is not null and abs(c) < {TOO_LARGE}D)"))
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    width = length[0].n if length else 0
    return rows.where(F.size("v") == width).select("vec_id", F.expr(f"transform(v, c -> floor({SCALE} * c) + {OFFSET})").alias("x"))


def fit(x: DataFrame, components: int) -> Whitening | None:
    """The leading components of distinct scaled vectors ``x``; None if there
    are none.  There are fewer components where the vectors do not vary in as
    many directions."""
    n = x.count()
    if n == 0:
        return None
    total = [s + n * OFFSET for s in summed(x, OFFSET, lambda y: y.sum(axis=0))]
    centre = np.array([(2 * s + n) // (2 * n) for s in total], dtype=np.int64)
    rest = np.array([s - n * int(c) for s, c in zip(total, centre)], dtype=object)
    width = len(centre)
    upper = np.triu_indices(width)

    def squares(y: np.ndarray) -> np.ndarray:
        """Sums of squares of each dimension and, after it, of its sum with each later one."""
        return np.concatenate([np.concatenate([
            (y[:, [i]] ** 2).sum(axis=0), ((y[:, [i]] + y[:, i + 1:]) ** 2).sum(axis=0)]) for i in range(width)])

    sums = np.zeros((width, width), dtype=object)
    sums[upper] = summed(x, centre, squares)
    single = np.diag(sums)
    twice_products = np.where(np.eye(width, dtype=bool), 2 * sums, sums - single[:, None] - single[None, :])
    exact = n * twice_products - 2 * np.outer(rest, rest)
    covariance = np.zeros((width, width))
    covariance[upper] = [int(e) / (2 * n * n) for e in exact[upper]]  # the first rounding
    covariance = covariance + np.triu(covariance, 1).T
    variances, vectors = np.linalg.eigh(covariance)
    kept = [i for i in np.argsort(-variances)[:components] if variances[i] > LEAST_VARIANCE * variances.max()]
    return Whitening(n, centre, rest, vectors.T[kept], variances[kept], float(np.trace(covariance)))


def summed(x: DataFrame, centre: np.ndarray | int, measure) -> list[int]:
    """The sum over all rows of ``measure``, which turns a block of vectors less
    ``centre`` into whole numbers; exact, whatever their size."""
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                y = stacked(batch["x"]) - centre
                found = measure(exact_for(y, 4 * len(y)))
                yield pd.DataFrame({"at": np.arange(len(found)), "part": [str(p) for p in found]})

    parts = x.mapInPandas(blocks, "at int, part string").groupBy("at").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("s"))
    return [int(r.s) for r in parts.orderBy("at").collect()]


def stacked(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.tolist())


def exact_for(y: np.ndarray, terms: int) -> np.ndarray:
    """``y`` in a type that holds the sum of ``terms`` of its squares exactly."""
    largest = max(abs(int(y.max())), abs(int(y.min())))
    return y if largest**2 * terms < 2**63 else y.astype(object)


def identity_error(x: DataFrame, model: Whitening) -> float:
    """The largest entry, in absolute value, of the covariance of the fitted
    vectors ``x`` once whitened, less the identity matrix."""
    k = len(model.variances)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                w = model.project(stacked(batch["x"]))
                yield pd.DataFrame({"at": np.arange(k * k + k), "part": np.concatenate([(w.T @ w).ravel(), w.sum(axis=0)])})

    parts = x.mapInPandas(blocks, "at int, part double").groupBy("at").agg(F.sum("part").alias("s"))
    sums = np.array([r.s for r in parts.orderBy("at").collect()]) / model.n
    mean = sums[k * k:]
    return float(np.abs(sums[:k * k].reshape(k, k) - np.outer(mean, mean) - np.eye(k)).max())


def whitened(vectors: DataFrame, components: int = 16) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)``
    for every usable row of ``vectors`` (``vec_id``, ``embedding``; see
    :func:`scaled`) and component, numbered from 1 by falling variance.

    ``deviation`` is the exact squared distance of ``n`` times the scaled vector
    from the sum of the fitted ones; ``explained`` the component's share of all
    variance.  Repeated rows each give their own.  Vectors that are all alike
    have no components, so they give no rows, as does an empty table."""
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
              "explained double, identity_error double")
    rows = scaled(vectors)
    distinct = stored(rows.select("x").distinct(), "distinct-vectors", compression="zstd")
    model = fit(distinct, components)
    if model is None or not len(model.variances):
        return rows.sparkSession.createDataFrame([], schema)
    error, k = identity_error(distinct, model), len(model.variances)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = stacked(batch["x"])
                y = exact_for(x - model.centre, 4 * model.n**2 * x.shape[1])
                from_sum = model.n * y - model.rest.astype(y.dtype)
                yield pd.DataFrame({
                    "vec_id": batch["vec_id"].repeat(k), "component": np.tile(np.arange(1, k + 1), len(x)), "n": model.n,
                    "deviation": (from_sum**2).sum(axis=1).astype(object).repeat(k), "whitened": model.project(x).ravel(),
                    "explained": np.tile(model.variances / model.total_variance, len(x)), "identity_error": error})

    return rows.mapInPandas(project, schema)
