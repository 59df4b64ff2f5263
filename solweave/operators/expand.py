"""Row-generating operators: one input row to many output rows.

Long series are generated in two levels: first one row per chunk of at most
``CHUNK`` steps, then the chunks are spread over partitions and each expands
its own steps.  No row ever holds an array longer than ``CHUNK``, and the
expansion work is distributed however uneven the input rows are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK = 4096


def series(
    df: DataFrame, start: Column, count: Column, step: Column, out: str, partitions: int | None = None
) -> DataFrame:
    """Each row repeated for ``out = start + k * step``, ``k = 0 .. count-1``.
    Rows with ``count <= 0`` give nothing."""
    staged = df.select("*", start.alias("_start"), count.alias("_count"), step.alias("_step")).where(
        F.col("_count") > 0
    )
    chunks = staged.select(
        "*",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_count") - 1) / CHUNK).cast("bigint"))).alias(
            "_chunk"
        ),
    )
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    spread = chunks.repartition(n)
    lo = F.col("_chunk") * CHUNK
    hi = F.least(F.col("_count"), lo + CHUNK) - 1
    expanded = spread.select("*", F.explode(F.sequence(lo, hi)).alias("_k"))
    return expanded.withColumn(out, F.col("_start") + F.col("_k") * F.col("_step")).drop(
        "_start", "_count", "_step", "_chunk", "_k"
    )
