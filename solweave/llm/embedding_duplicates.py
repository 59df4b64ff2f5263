"""Near-duplicate embeddings, by spherical k-means.

K-means on the directions of a sample gives cells of similar vectors.  Every
vector joins its few nearest cells, and vectors are compared only within cells,
block by block.  A pair that shares several cells counts in the first of them.

Crowds come first: where a large share of all vectors lies so close around one
of the sample that any two of them must be linked, they are counted and not
compared.  Only the vectors near a crowd's edge are compared with its members.
So thousands of copies cost no more than as many other vectors.

Equal vectors are one vector with a number of copies throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solweave.llm.working import stored
from solweave.operators.components import moved_nodes

#: Vectors a cell holds on average, and how many cells there are at most.
CELL_ROWS, MOST_CELLS = 512, 4096
#: Cells that every vector joins.  Of random pairs at a cosine of 0.93, all in
#: 16 to 64 cells, 999 of 1000 in 256 and 997 of 1000 in 1024 share one of six.
JOINED = 6
#: Vectors that k-means learns from for each cell, and those searched for crowds.
SAMPLE_PER_CELL, CROWD_SAMPLE = 32, 4096
#: The least share of the sample that makes a crowd.
CROWD_SHARE = 1 / 256
#: Vectors of a cell or crowd that are compared with others at a time.
BLOCK_ROWS = 2048
#: Cosines between sums of angles are rounded; crowds keep this distance from the bound.
ROUNDING = 1e-9

GROUP = ["label", "width", "cell", "crowd"]
MEMBER = "crowd >= 0 and crowd = home"


def near_duplicates(vectors: DataFrame, similarity: float = 0.93) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors``
    (``vec_id``, ``embedding``, ``label``).

    Two rows are linked if their labels are equal and not null, their vectors
    have the same length, and the cosine is at least ``similarity``.  ``n_links``
    counts the other rows linked with a row, ``component_id`` is the smallest id
    that links lead to, and the row of that id is ``kept``.  Repeated rows are
    rows of their own.  Vectors that are null, zero, or hold null or non-finite
    entries have no links."""
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("v"))
    usable = rows.where("label is not null and forall(v, c -> c is not null and abs(c) < double('inf')) and exists(v, c -> c != 0)")
    distinct = usable.groupBy("label", "v").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = stored(distinct.withColumn("key", F.monotonically_increasing_id()), "distinct-vectors")
    n, width = distinct.agg(F.count("*"), F.max(F.size("v"))).first()
    if n:
        placed = stored(in_cells(distinct, n, width, similarity), "vectors-in-cells", compression="zstd")
        members = placed.where(MEMBER)
        crowds = members.groupBy(GROUP).agg(F.sum("copies").alias("size"), F.min("key").alias("least"))
        in_crowds = members.join(crowds, GROUP).select("key", (F.col("size") - F.col("copies")).alias("links"), "least")
        links = stored(in_crowds.unionByName(compared(placed, width, similarity)), "links", compression="zstd")
        moved = moved_nodes(links.select(F.col("key").alias("src"), F.col("least").alias("dst")))
        counts = links.groupBy("key").agg(F.sum("links").alias("links"))
        found = distinct.join(counts, "key", "left").join(moved.withColumnRenamed("node", "key"), "key", "left").withColumn(
            "component", F.coalesce("component", "key"))
        least = found.groupBy("component").agg(F.min("first_id").alias("component_id"))
        found = found.join(least, "component").select(
            "label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
        rows = rows.join(found, ["label", "v"], "left")
    else:
        rows = rows.withColumns({"n_links": F.lit(None).cast("long"), "component_id": F.col("vec_id")})
    component = F.coalesce("component_id", "vec_id").cast("long")
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                       component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def unit(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of length one, the shorter filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    out /= np.abs(out).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def sample(distinct: DataFrame, n: int, size: int) -> DataFrame:
    """About ``size`` of ``n`` vectors, chosen by their hash."""
    return distinct.where(F.pmod(F.xxhash64("v"), F.lit(max(1, n // size))) == 0)


def crowd_centres(vectors: np.ndarray, closeness: float) -> np.ndarray:
    """Vectors around which many others lie within ``closeness``, the most
    crowded first; none lies in the crowd of another."""
    near = np.zeros((len(vectors), len(vectors)), bool)
    for at in range(0, len(vectors), 1024):
        near[at:at + 1024] = vectors[at:at + 1024] @ vectors.T >= closeness
    chosen, free = [], np.ones(len(vectors), bool)
    counts = near.sum(axis=1)
    while counts.max(initial=0) >= max(3, CROWD_SHARE * len(vectors)):
        chosen.append(int(counts.argmax()))
        taken = near[chosen[-1]] & free
        counts -= near[:, taken].sum(axis=1)
        free &= ~taken
        counts[~free] = 0
    return vectors[chosen]


def in_cells(distinct: DataFrame, n: int, width: int, similarity: float) -> DataFrame:
    """Every vector once for each cell it joins and each crowd it belongs to or
    borders on.  ``home`` is the crowd that it belongs to, or -1; its members
    join no cells."""
    wide = F.concat("v", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("v")))
    n_cells = min(MOST_CELLS, -(-n // CELL_ROWS))
    learned = sample(distinct, n, n_cells * SAMPLE_PER_CELL).select(
        array_to_vector(F.transform(wide, lambda c: c / F.array_max(F.transform("v", F.abs)))).alias("features"))
    centres = np.zeros((1, width))
    if n_cells > 1:
        model = KMeans(k=n_cells, distanceMeasure="cosine", initMode="random", maxIter=10, seed=1).fit(learned)
        centres = np.array(model.clusterCenters())
    half = np.arccos(similarity) / 2
    member, border = np.cos(half) + ROUNDING, np.cos(3 * half) - ROUNDING
    crowds = crowd_centres(unit(sample(distinct, n, CROWD_SAMPLE).select("v").toPandas()["v"], width), member)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            v = unit(batch["v"], width)
            home, near = np.full(len(v), -1), np.zeros((len(v), 0), bool)
            if len(crowds):
                cosines = v @ crowds.T
                home = np.where(cosines.max(axis=1) >= member, cosines.argmax(axis=1), -1)
                near = cosines >= border
            joined = np.sort(np.argsort(-(v @ centres.T), axis=1, kind="stable")[:, :JOINED], axis=1)
            loose = np.flatnonzero(home < 0)
            at, crowd = np.nonzero(near)
            rows = np.concatenate([loose.repeat(joined.shape[1]), at])
            out = batch.iloc[rows][["key", "label", "v", "copies"]]
            yield out.assign(
                width=batch["v"].str.len().to_numpy()[rows], home=home[rows], cells=list(joined[rows]),
                cell=np.concatenate([joined[loose].ravel(), np.full(len(at), -1)]),
                crowd=np.concatenate([np.full(loose.size * joined.shape[1], -1), crowd]))

    label = distinct.schema["label"].dataType.simpleString()
    return distinct.mapInPandas(place, f"key long, label {label}, v array<double>, copies long, width int, home int, "
                                       "cells array<int>, cell int, crowd int")


def compared(placed: DataFrame, width: int, similarity: float) -> DataFrame:
    """``(key, links, least)``: links found by comparing vectors within cells,
    and members of crowds with those at their borders.  ``least`` is a vector
    that links lead to; together these connect all that is linked.

    A group is dealt into blocks.  In a cell every two blocks meet; in a crowd
    every block of members meets every block at the border."""
    in_cell, member = F.col("crowd") < 0, F.expr(MEMBER)
    blocks = lambda rows: F.ceil(F.count_if(rows) / BLOCK_ROWS).cast("int")
    sizes = placed.groupBy(GROUP).agg(blocks(in_cell | member).alias("blocks"), blocks(~in_cell & ~member).alias("at_border"))
    sizes = sizes.where("blocks > 0 and (crowd < 0 or at_border > 0)")
    own = lambda n: F.pmod(F.xxhash64("key"), F.col(n)).cast("int")
    each = lambda n, meets: F.transform(F.sequence(F.lit(0), F.col(n) - 1), lambda o: F.struct(
        *[c.alias(name) for c, name in zip(meets(o), ("a", "b", "left", "right"))]))
    meets = F.when(in_cell, each("blocks", lambda o: (F.least(o, own("blocks")), F.greatest(o, own("blocks")), own("blocks") <= o, own("blocks") >= o)))
    meets = meets.when(member, each("at_border", lambda o: (own("blocks"), o, F.lit(False), F.lit(True))))
    meets = meets.otherwise(each("blocks", lambda o: (o, own("at_border"), F.lit(True), F.lit(False))))
    tasks = placed.join(sizes, GROUP).select("*", F.explode(meets).alias("at")).select(
        *GROUP, "at.*", "key", "v", "copies", "home", "cells")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return links_between(group, unit(group["v"], width), similarity)

    return tasks.groupBy(*GROUP, "a", "b").applyInPandas(compare, "key long, links long, least long")


def links_between(group: pd.DataFrame, v: np.ndarray, similarity: float) -> pd.DataFrame:
    """Links between the ``left`` and the ``right`` rows of a group."""
    left, right = (np.flatnonzero(group[side]) for side in ("left", "right"))
    key, copies, home = (group[c].to_numpy() for c in ("key", "copies", "home"))
    cells, cell, crowd = np.stack(group["cells"].tolist()), group["cell"].iloc[0], group["crowd"].iloc[0]
    links, pairs = np.zeros(len(group), np.int64), []
    for at in range(0, len(left), 256):
        some = left[at:at + 256]
        a, b = np.nonzero(v[some] @ v[right].T >= similarity)
        a, b = some[a], right[b]
        if crowd < 0:
            first = (a < b) | ~(group["left"].to_numpy()[b] & group["right"].to_numpy()[a])  # within a block each pair comes twice
            a, b = a[first], b[first]
            earlier = np.zeros(len(a), bool)
            for c in range(cells.shape[1]):
                shared = (cells[b] == cells[a][:, [c]]).any(axis=1)
                earlier |= shared & (cells[a][:, c] < cell)
        else:
            earlier = (home[a] >= 0) & (home[a] < crowd)  # counted in the other crowd
        a, b = a[~earlier], b[~earlier]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        pairs.append((a, b))
    a, b = (np.concatenate(side) if pairs else np.zeros(0, int) for side in (zip(*pairs) if pairs else ((), ())))
    least, before = key.copy(), None
    while before is None or (least != before).any():
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
    found = links > 0
    return pd.DataFrame({"key": key[found], "links": links[found], "least": least[found]})
