"""Incremental maintenance of derived tables.

The enriched history is kept as a Parquet table partitioned by UTC day.  A
merge recomputes the join only for the (location, bucket) keys that new
readings or late observations touch, and rewrites only the days holding
those keys; everything else stays as written.  Recomputing from the inputs,
rather than patching rows, makes a merge idempotent: running it again with
the same inputs writes the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solweave import schemas
from solweave.functions import bucket_start, utc_day
from solweave.operators import enrich as E
from solweave.operators.joins import null_safe_join
from solweave.operators.upsert import partitions_in, read_partitions, replace_partitions, table_exists


def _keys(df: DataFrame, loc: str, pms: int) -> DataFrame:
    return df.select(F.col(loc).alias("_k_loc"), bucket_start("ts_ms", pms).alias("_k_bucket"))


def merge_enriched(
    spark: SparkSession,
    table: str,
    readings: DataFrame,
    observations: DataFrame,
    new_readings: DataFrame,
    new_observations: DataFrame,
    period_s: int = E.DEFAULT_PERIOD_S,
) -> DataFrame:
    """Merge newly arrived rows into the enriched table at ``table``.

    ``readings`` and ``observations`` are the full histories (new rows
    included); ``new_*`` are the rows that arrived since the last merge.
    Rows of readings whose matches may have changed (those sharing a key
    with a new row) are replaced: a -1 row becomes its matched rows once
    weather for its bucket arrives.  The first load passes the whole history
    as new."""
    pms = E._period_ms(period_s)
    changed = _keys(new_readings, "location", pms).unionByName(
        _keys(new_observations.where(F.col("location_name").isNotNull()), "location_name", pms)
    ).distinct()
    r = null_safe_join(
        readings.withColumn("_k_loc", F.col("location")).withColumn("_k_bucket", bucket_start("ts_ms", pms)),
        changed, ["_k_loc", "_k_bucket"], "left_semi",
    ).drop("_k_loc", "_k_bucket")
    w = observations.withColumn("_k_loc", F.col("location_name")).withColumn("_k_bucket", bucket_start("ts_ms", pms))
    w = w.join(changed, ["_k_loc", "_k_bucket"], "left_semi").drop("_k_loc", "_k_bucket")
    fresh = E.enrich(r, w, period_s).withColumn("bucket_ms", bucket_start("ts_ms", pms)).withColumn(
        "day", utc_day("ts_ms")
    )
    if table_exists(spark, table):
        held = read_partitions(spark, table, partitions_in(r.select(utc_day("ts_ms").alias("day")), "day")).select(*fresh.columns)
        kept = null_safe_join(
            held.withColumn("_k_loc", F.col("location_name")).withColumn("_k_bucket", F.col("bucket_ms")),
            changed, ["_k_loc", "_k_bucket"], "left_anti",
        ).drop("_k_loc", "_k_bucket")
        fresh = kept.unionByName(fresh)
    replace_partitions(fresh, table, "day")
    return read_enriched(spark, table)


def read_enriched(spark: SparkSession, table: str) -> DataFrame:
    return read_partitions(spark, table).select(*schemas.ENRICHED_COLUMNS)
