"""Join helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null equals null (grouping semantics), keeping
    one copy of each key column.  Spark plans ``<=>`` on all keys as an
    ordinary equi-join."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys])
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    if how in ("full", "outer", "full_outer", "fullouter", "right", "right_outer"):
        return joined.select(
            *[F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys],
            *[c for c in joined.columns if c not in keys and not c.startswith("_r_")],
        )
    return joined.drop(*[f"_r_{k}" for k in keys])
