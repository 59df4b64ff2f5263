"""Steps between consecutive event times of one entity (a panel, a place).

One place can hold most of a history, so times are ordered within each entity
and day.  Days are then joined through their first and last times, or through
their sessions, so only few rows are ordered over an entity's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solweave.functions import day_number
from solweave.operators.spread import by_key


def _daily_times(df: DataFrame, entity: list[str], ts: str) -> DataFrame:
    """Distinct times as ``ts_ms`` with their ``_day``, shuffled once by entity and day."""
    times = df.select(*entity, F.col(ts).alias("ts_ms"), day_number(ts).alias("_day"))
    return by_key(times, *entity, "_day").dropDuplicates([*entity, "_day", "ts_ms"])


def gaps(df: DataFrame, entity: list[str], ts: str = "ts_ms") -> DataFrame:
    """Consecutive distinct-time pairs as ``gap_start_ms``, ``gap_end_ms``."""
    times = _daily_times(df, entity, ts)
    within = times.withColumn("_before", F.lag("ts_ms").over(Window.partitionBy(*entity, "_day").orderBy("ts_ms")))
    days = times.groupBy(*entity, "_day").agg(F.min("ts_ms").alias("ts_ms"), F.max("ts_ms").alias("_last"))
    between = days.withColumn("_before", F.lag("_last").over(Window.partitionBy(*entity).orderBy("_day")))
    steps = within.unionByName(between.drop("_last")).where("_before is not null")
    return steps.select(*entity, F.col("_before").alias("gap_start_ms"), F.col("ts_ms").alias("gap_end_ms"))


def with_next(df: DataFrame, entity: list[str], value: str) -> DataFrame:
    """Each row of an entity (``ts_ms``, ``value``; one row for each time) with
    ``next_ts_ms`` and ``next_<value>`` of the row that follows it, null after
    the last.  The last row of a day comes twice: without a next one, and with
    the first of a later day."""
    pair = F.struct("ts_ms", value)
    daily = df.select(*entity, "ts_ms", value, day_number("ts_ms").alias("_day"))
    within = daily.withColumn("_next", F.lead(pair).over(Window.partitionBy(*entity, "_day").orderBy("ts_ms")))
    days = daily.groupBy(*entity, "_day").agg(F.min(pair).alias("_first"), F.max(pair).alias("_last"))
    between = days.withColumn("_next", F.lead("_first").over(Window.partitionBy(*entity).orderBy("_day"))).where("_next is not null")
    every = within.drop("_day").unionByName(between.select(*entity, "_last.*", "_next"))
    return every.select(*entity, "ts_ms", value, F.col("_next.ts_ms").alias("next_ts_ms"), F.col(f"_next.{value}").alias(f"next_{value}"))


def sessions(df: DataFrame, entity: list[str], gap_ms: int, ts: str = "ts_ms") -> DataFrame:
    """Runs of an entity's distinct times with no step above ``gap_ms``:
    ``session_start_ms``, ``session_end_ms`` and ``reports`` (distinct times).

    Sessions are found within each day and then joined across days, so what is
    ordered over an entity's whole history is a row for each session of a day."""
    times = _daily_times(df, entity, ts).select(
        *entity, "_day", F.col("ts_ms").alias("session_start_ms"), F.col("ts_ms").alias("session_end_ms"),
        F.lit(1).cast("long").alias("reports"))
    return _joined(_joined(times, [*entity, "_day"], gap_ms), entity, gap_ms).drop("_session")


def _joined(parts: DataFrame, keys: list[str], gap_ms: int) -> DataFrame:
    """Parts of sessions joined where no more than ``gap_ms`` lies between,
    numbered from 1 within ``keys``."""
    order = Window.partitionBy(*keys).orderBy("session_start_ms")
    before: Column = F.lag("session_end_ms").over(order)
    begins = before.isNull() | (F.col("session_start_ms") - before > gap_ms)
    numbered = parts.withColumn("_begins", begins.cast("long")).withColumn(
        "_session", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("session_start_ms").alias("session_start_ms"), F.max("session_end_ms").alias("session_end_ms"),
        F.sum("reports").alias("reports"))
