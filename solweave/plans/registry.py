"""Jobs over the plant registry: parsing, panel expansion, the expected
reporting schedule, the weather request schedule and reconciliation with
what actually reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solweave.functions import epoch_ms, utc_day
from solweave.functions.timecols import MS_PER_DAY
from solweave.operators.expand import series
from solweave.plans import common


def scan_plant_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registry line as a typed plant row, or nulls and a reason."""
    return common.plants(spark, data_dir)


def panels_of(plants: DataFrame) -> DataFrame:
    """One row per panel of each valid line, ids ``"1"`` to ``"n"``; lines
    with zero or negative counts give none.  Conflicting lines for a plant
    each expand on their own."""
    one = F.lit(1).cast("bigint")
    numbered = series(plants, one, F.col("panel_number").cast("bigint"), one, "_panel")
    return numbered.select(
        "line_id", "location_name", "plant_id", F.col("_panel").cast("string").alias("panel_id"), "message_period_ms")


def expand_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per registered panel."""
    return panels_of(common.registered_plants(spark, data_dir))


EPOCH_2000_MS = 946_684_800_000
HOUR_MS = 3_600_000


def first_history_hour(spark: SparkSession, data_dir: str) -> tuple[int, int]:
    """``[start, end)`` of the first UTC hour of the reading history (times
    before 2000, from reset clocks, are ignored).  One scalar aggregate."""
    first = (
        common.readings(spark, data_dir)
        .where(F.col("ts_ms") >= EPOCH_2000_MS)
        .agg(F.min("ts_ms").alias("t"))
        .first()["t"]
    )
    if first is None:
        return 0, 0
    start = first - first % HOUR_MS
    return start, start + HOUR_MS


def expected_readings(
    spark: SparkSession, data_dir: str, start_ms: int | None = None, end_ms: int | None = None
) -> DataFrame:
    """Times in ``[start_ms, end_ms)`` at which each registered panel should
    report, every ``message_period_ms`` from ``start_ms``.  Without a range,
    the first hour of the reading history is used."""
    if start_ms is None or end_ms is None:
        start_ms, end_ms = first_history_hour(spark, data_dir)
    panels = expand_panels(spark, data_dir)
    span = F.lit(int(end_ms) - int(start_ms))
    period = F.col("message_period_ms")
    count = F.when(span > 0, F.floor((span - 1) / period) + 1).otherwise(0)
    out = series(panels, F.lit(int(start_ms)), count, period, "expected_ms")
    return out.select("line_id", "location_name", "plant_id", "panel_id", "expected_ms")


def panel_availability_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered panel and UTC day of the log: reports due, distinct ones
    received, and their share.

    A schedule has as many points in a day as its period fits into it, so they
    are counted without being listed.  Where several lines register a panel, the
    first counts.  A late report counts on the day it was taken."""
    panel = ["location_name", "plant_id", "panel_id"]
    panels = expand_panels(spark, data_dir).groupBy(*panel).agg(F.min_by("message_period_ms", "line_id").alias("_period"))
    readings = common.readings(spark, data_dir)
    days = [r[0] for r in readings.select(utc_day(epoch_ms("record_ts"))).distinct().collect()]  # a calendar's worth
    due = panels.select(*panel, F.explode(F.lit(days).cast("array<date>")).alias("day"), F.ceil(F.lit(MS_PER_DAY) / F.col("_period")).alias("expected"))
    taken = readings.select(F.col("location").alias("location_name"), "plant_id", "panel_id", "ts_ms").distinct()
    received = taken.groupBy(*panel, utc_day("ts_ms").alias("day")).agg(F.count("*").alias("received"))
    found = due.join(received, [*panel, "day"], "left").withColumn("received", F.coalesce("received", F.lit(0).cast("long")))
    return found.withColumn("received_share", F.col("received") / F.col("expected"))


def registered_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct location names of valid registry lines."""
    return common.registered_plants(spark, data_dir).select("location_name").distinct()


def weather_request_grid(
    spark: SparkSession, data_dir: str, start_ms: int | None = None, end_ms: int | None = None,
    period_s: int = 5,
) -> DataFrame:
    """The poller's schedule: each registry location at
    ``start_ms + 1000 + k * period`` while before ``end_ms``.  Without a
    range, the first hour of the reading history is used."""
    if start_ms is None or end_ms is None:
        start_ms, end_ms = first_history_hour(spark, data_dir)
    if period_s <= 0:
        raise ValueError("period_s must be positive")
    first = int(start_ms) + 1000
    step = int(period_s) * 1000
    span = int(end_ms) - first
    count = (span - 1) // step + 1 if span > 0 else 0
    locs = registered_locations(spark, data_dir)
    out = series(locs, F.lit(first).cast("bigint"), F.lit(count).cast("bigint"), F.lit(step).cast("bigint"),
                 "request_ms")
    return out.select(F.col("location_name").alias("requested_location"), "request_ms")


def registry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plants (location, plant_id) in the registry, reporting, or both: valid
    registry lines, reading rows and distinct panels seen for each."""
    reg = (
        common.registered_plants(spark, data_dir)
        .groupBy(F.col("location_name").alias("location"), "plant_id")
        .agg(F.count(F.lit(1)).alias("registry_lines"))
    )
    seen = (
        common.located(common.readings(spark, data_dir))
        .groupBy("location", "plant_id")
        .agg(F.count(F.lit(1)).alias("readings"), F.count_distinct("panel_id").alias("panels_seen"))
    )
    both = reg.join(seen, (reg.location == seen.location) & reg.plant_id.eqNullSafe(seen.plant_id), "full")
    return both.select(
        F.coalesce(reg.location, seen.location).alias("location"),
        F.coalesce(reg.plant_id, seen.plant_id).alias("plant_id"),
        F.coalesce("registry_lines", F.lit(0)).alias("registry_lines"),
        F.coalesce("readings", F.lit(0)).alias("readings"),
        F.coalesce("panels_seen", F.lit(0)).alias("panels_seen"),
    )


def unpolled_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry locations that never receive weather under their exact name,
    with their plant count and reading rows."""
    reg = common.registered_plants(spark, data_dir)
    plants = reg.groupBy("location_name").agg(F.count_distinct("plant_id").alias("plants"))
    polled = common.observations(spark, data_dir).select("location_name").distinct()
    unpolled = plants.join(polled, "location_name", "left_anti")
    counts = (
        common.readings(spark, data_dir)
        .groupBy(F.col("location").alias("location_name"))
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    return unpolled.join(counts, "location_name", "left").select(
        "location_name", "plants", F.coalesce("readings", F.lit(0)).alias("readings")
    )


def registration_flags(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Readings with ``registered``: some valid line has the reading's exact
    location and plant id and a panel count covering its panel id (the panel
    id being a plain decimal 1..n).  Works with streaming readings; the
    registry side is aggregated to one row per (location, plant) first, so
    the join never fans out."""
    reg = (
        plants.where(F.col("panel_number") >= 1)
        .groupBy(F.col("location_name").alias("_rloc"), F.col("plant_id").alias("_rplant"))
        .agg(F.max("panel_number").alias("_max_panels"))
    )
    n = F.when(F.col("panel_id").rlike(r"^[1-9][0-9]{0,9}\z"), F.col("panel_id").try_cast("bigint"))
    joined = readings.join(
        reg, (F.col("location") == F.col("_rloc")) & (F.col("plant_id") == F.col("_rplant")), "left"
    )
    ok = F.coalesce((n >= 1) & (n <= F.col("_max_panels")), F.lit(False))
    return joined.withColumn("registered", ok).drop("_rloc", "_rplant", "_max_panels")


def stream_registry_check_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(arrival_seq, registered)`` for every stored reading row."""
    flags = registration_flags(common.readings(spark, data_dir), common.registered_plants(spark, data_dir))
    return flags.select("arrival_seq", "registered")
