"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solweave import settings


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read
    back: later steps start from files every executor can read, so a lost
    executor costs no recomputation of what came before."""
    path = settings.run_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_keys(df: DataFrame, key: str = "row_key") -> DataFrame:
    """``df`` with a column ``key`` that is unique whatever the rows hold.
    Stored, so that every later read sees the same keys."""
    return stored(df.withColumn(key, F.monotonically_increasing_id()), "rows", compression="zstd")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores after it as long as ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
