"""Histories are ordered in many small tasks, however well they compress."""

from __future__ import annotations

from pyspark.sql import functions as F

from solweave.operators import enrich, sequences, spread


def partitions(df):
    return df.select(F.spark_partition_id()).distinct().count()


def panels(spark):
    return spark.range(4000).select((F.col("id") % 200).alias("panel"), (F.col("id") * 1000).alias("ts_ms"))


def test_rows_stay_in_all_shuffle_partitions(spark):
    assert partitions(spread.by_key(panels(spark), "panel")) == 8


def test_steps_of_panels_are_found_in_all_shuffle_partitions(spark):
    assert partitions(sequences.gaps(panels(spark), ["panel"])) >= 8


def test_matches_are_counted_in_all_shuffle_partitions(spark, monkeypatch):
    parts = []
    monkeypatch.setattr(enrich, "by_key", lambda df, *keys: parts.append(spread.by_key(df, *keys)) or parts[-1])
    at = F.timestamp_millis("ts_ms").alias("record_ts")
    readings = panels(spark).select(F.lit("Here").alias("location"), "ts_ms", at)
    counts = enrich.match_histogram(readings, readings.withColumnRenamed("location", "location_name")).collect()
    assert sum(r.readings for r in counts) == 4000 and {r.matches for r in counts} == {5}
    assert partitions(parts[0]) == 8
