"""Energy from power readings at uneven times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solweave.functions import utc_day
from solweave.operators.sequences import with_next
from solweave.plans import common

PANEL = ["location", "plant_id", "panel_id"]
MS_PER_HOUR = 3_600_000


def panel_power_times(readings: DataFrame) -> DataFrame:
    """Each panel's mean power at each of its times, from rows with a location
    whose power is a finite number."""
    power = F.col("panel_voltage") * F.col("panel_current")
    rows = common.located(readings).select(*PANEL, "ts_ms", power.alias("power_w")).where(F.abs("power_w") < float("inf"))
    return rows.groupBy(*PANEL, "ts_ms").agg(F.avg("power_w").alias("power_w"))


def plant_energy(readings: DataFrame, max_gap_s: int = 60) -> DataFrame:
    """``(location, plant_id, day, energy_wh, measured_ms)``: between a panel's
    neighbouring readings power changes evenly; silences above ``max_gap_s``
    yield nothing.  A step over midnight counts on the day it begins."""
    steps = with_next(panel_power_times(readings), PANEL, "power_w")
    length = F.col("next_ts_ms") - F.col("ts_ms")
    measured = F.when(length <= int(max_gap_s) * 1000, length)
    energy = (F.col("power_w") + F.col("next_power_w")) / 2 * measured / MS_PER_HOUR
    return steps.groupBy("location", "plant_id", utc_day("ts_ms").alias("day")).agg(
        F.coalesce(F.sum(energy), F.lit(0.0)).alias("energy_wh"), F.coalesce(F.sum(measured), F.lit(0).cast("long")).alias("measured_ms"))


def plant_energy_daily(spark: SparkSession, data_dir: str, max_gap_s: int = 60) -> DataFrame:
    """Energy that each plant yielded per day, redeliveries counted once."""
    return plant_energy(common.unique_readings(spark, data_dir), max_gap_s)
