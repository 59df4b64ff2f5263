"""Dealing rows to tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def by_key(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` hashed by ``keys`` into all shuffle partitions of the session.

    With no number given, Spark merges partitions until they have a certain size
    as stored.  Times and names compress so well that one task then sorts or
    groups many millions of rows."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
