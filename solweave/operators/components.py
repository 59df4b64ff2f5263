"""Connected components of a graph held as DataFrames.

Alternating star contraction: every round replaces each node's links by links
to the smallest node it can see, first for its larger neighbours, then for its
smaller ones.  The graph shrinks towards one star per component in a number of
rounds that grows with the logarithm of the longest chain.  No step gathers a
component in one place: each is a minimum per node, combined before the
shuffle, and a join.  Links are written to the shared checkpoint folder each
round, so a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solweave.settings import run_folder
from solweave.sources.tables import save_table


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` where ``component`` is the smallest node of the
    node's component.  ``nodes`` has column ``node``; ``edges`` has ``src``
    and ``dst`` (undirected, repeats and self-links allowed).  Edge endpoints
    missing from ``nodes`` are added."""
    ends = edges.select("src", "dst")
    joined = moved_nodes(ends)
    every = nodes.select("node").unionByName(ends.select(F.explode(F.array("src", "dst")).alias("node"))).distinct()
    return every.join(joined, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def moved_nodes(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of ``edges`` that are not
    themselves the smallest of their component."""
    before, links = None, _stored(_downward(edges.select("src", "dst")))
    while True:
        found = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())
        if found == before:
            return links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
        before, links = found, _stored(_small_star(_large_star(links)))


def _stored(links: DataFrame) -> DataFrame:
    return save_table(links, run_folder(links.sparkSession, "links"))


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node to its smaller one."""
    return links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).where(
        "src > dst").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Larger neighbours of a node, linked to the smallest it can see."""
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("_least"))
    return _downward(both.where("dst > src").join(least, "src").select(
        F.col("dst").alias("src"), F.least("_least", "src").alias("dst")))


def _small_star(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours, linked to the smallest of them."""
    least = links.groupBy("src").agg(F.min("dst").alias("_least"))
    moved = links.join(least, "src").select(F.col("dst").alias("src"), F.col("_least").alias("dst"))
    return _downward(moved.unionByName(least.select("src", F.col("_least").alias("dst"))))
