"""Exact nearest-rank percentiles per group, without collecting a group.

The ``p``-th percentile of ``n`` values is the ``ceil(p/100 * n)``-th smallest.
Spark's ``percentile_disc`` keeps a map of every distinct value of a group in
one aggregation buffer, which fails when one group holds a large share of the
data.  This operator is a two-pass radix select instead:

1. Count values per (group, coarse bin), where a bin is ``value >> shift``.
   This is an ordinary aggregation with map-side combining, so a hot group
   is spread over all tasks.  A window over the few bins of each group finds
   the bin holding each wanted rank, and the rank within that bin.
2. Count values per (group, value) inside the chosen bins only, and a window
   over those (at most ``2**shift`` values per bin) picks the exact value.

Both windows run over counts, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solweave.operators.joins import null_safe_join


def nearest_rank(
    df: DataFrame, group: list[str], value: str, percents: dict[str, float], shift: int = 16
) -> DataFrame:
    """``(group..., <name>...)``: for each name in ``percents``, the exact
    nearest-rank percentile of the non-null ``value`` (a BIGINT) in a group."""
    vals = df.select(*group, F.col(value).cast("bigint").alias("_v")).where(F.col("_v").isNotNull())
    bins = vals.groupBy(*group, F.shiftright("_v", shift).alias("_bin")).agg(F.count(F.lit(1)).alias("_c"))
    cum = Window.partitionBy(*group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*group)
    ranked = bins.select(
        *group, "_bin", "_c",
        F.sum("_c").over(cum).alias("_upto"),
        F.sum("_c").over(whole).alias("_n"),
    )
    names = list(percents)
    targets = F.explode(
        F.array(*[
            F.struct(F.lit(name).alias("_name"), F.lit(float(percents[name])).alias("_p"))
            for name in names
        ])
    ).alias("_t")
    wanted = ranked.select("*", targets).select(
        *group, "_bin", "_c", "_upto", "_n", F.col("_t._name").alias("_name"),
        F.ceil(F.col("_t._p").cast("decimal(12,6)") * F.col("_n").cast("decimal(20,0)") / F.lit(100))
        .cast("bigint").alias("_rank"),
    ).where((F.col("_upto") >= F.col("_rank")) & (F.col("_upto") - F.col("_c") < F.col("_rank")))
    chosen = wanted.select(
        *group, "_bin", "_name", (F.col("_rank") - (F.col("_upto") - F.col("_c"))).alias("_inner_rank")
    )
    chosen_bins = chosen.select(*group, "_bin").distinct()
    in_bins = null_safe_join(vals.withColumn("_bin", F.shiftright("_v", shift)), chosen_bins, [*group, "_bin"],
                             "left_semi")
    counts = in_bins.groupBy(*group, "_bin", "_v").agg(F.count(F.lit(1)).alias("_c"))
    cum2 = Window.partitionBy(*group, "_bin").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    exact = counts.select(*group, "_bin", "_v", "_c", F.sum("_c").over(cum2).alias("_upto"))
    picked = null_safe_join(exact, chosen, [*group, "_bin"]).where(
        (F.col("_upto") >= F.col("_inner_rank")) & (F.col("_upto") - F.col("_c") < F.col("_inner_rank"))
    )
    return picked.groupBy(*group).pivot("_name", names).agg(F.first("_v"))
