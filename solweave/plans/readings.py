"""Jobs over the panel reading history: validation, lateness, clock skew,
deduplication, gaps and sessions, hourly and daily performance, and
approximate fleet statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solweave import schemas
from solweave.functions import epoch_ms, hour_start, panel_power, utc_day, valid_or_null
from solweave.functions.measures import is_valid_number
from solweave.operators import sequences
from solweave.operators.dedup import copies_of, first_arrival
from solweave.operators.joins import null_safe_join
from solweave.operators.percentiles import nearest_rank
from solweave.plans import common
from solweave.settings import table_path
from solweave.sources.tables import save_table

PANEL = ["location", "plant_id", "panel_id"]
EPOCH_2000_MS = 946_684_800_000


# ---------------------------------------------------------------- quality

def validation_reason() -> F.Column:
    """First reason a reading is unusable downstream, or null."""
    loc = F.col("location")
    bad_measure = ~(
        is_valid_number("panel_voltage") & is_valid_number("panel_current") & is_valid_number("panel_temperature")
    )
    return (
        F.when(loc.isNull() | (loc == ""), F.lit("null_location"))
        .when(bad_measure, F.lit("bad_measure"))
        .when(F.col("ts_ms") < EPOCH_2000_MS, F.lit("bad_time"))
    )


def readings_validate(
    spark: SparkSession, data_dir: str, clean_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Split readings into a clean table and a quarantine table (with the
    reason), and return ``(arrival_seq, reason)`` for every row.

    Each row is written once, to the table it belongs to."""
    classified = common.readings(spark, data_dir).withColumn("reason", validation_reason())
    clean = save_table(classified.where(F.col("reason").isNull()).drop("reason"), clean_path or table_path(spark, "readings_clean"))
    bad = save_table(classified.where(F.col("reason").isNotNull()), quarantine_path or table_path(spark, "readings_quarantine"))
    return clean.select("arrival_seq", F.lit(None).cast("string").alias("reason")).unionByName(bad.select("arrival_seq", "reason"))


def lag_ms() -> F.Column:
    """Delay from payload time to record time, in ms (may be negative)."""
    return epoch_ms("record_ts") - F.col("ts_ms")


def late_arrivals(spark: SparkSession, data_dir: str, lateness_s: int = 300) -> DataFrame:
    """Per location and UTC day: readings, readings later than the join
    tolerates, and the largest delay."""
    lag = lag_ms()
    return common.readings(spark, data_dir).groupBy("location", utc_day("ts_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(lag > int(lateness_s) * 1000).alias("late"),
        F.max(lag).alias("max_lag_ms"),
    )


def clock_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant: readings, exact median delay, share of negative delays
    (clock ahead of the log) and largest delay."""
    r = common.located(common.readings(spark, data_dir)).withColumn("lag_ms", lag_ms())
    plant = ["location", "plant_id"]
    stats = r.groupBy(*plant).agg(
        F.count(F.lit(1)).alias("readings"),
        (F.count_if(F.col("lag_ms") < 0) / F.count(F.lit(1))).alias("negative_share"),
        F.max("lag_ms").alias("max_lag_ms"),
    )
    median = nearest_rank(r, plant, "lag_ms", {"median_lag_ms": 50})
    return null_safe_join(stats, median, plant, "left").select(
        *plant, "readings", "median_lag_ms", "negative_share", "max_lag_ms"
    )


def delivery_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(source, day, lag_ms)`` for every reading and observation row, day
    being the UTC date of the record time."""
    def part(df, source):
        return df.select(
            F.lit(source).alias("source"),
            utc_day(epoch_ms("record_ts")).alias("day"),
            lag_ms().alias("lag_ms"),
        )
    return part(common.readings(spark, data_dir), "sensors").unionByName(
        part(common.observations(spark, data_dir), "weather")
    )


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily delivery delay per source with exact nearest-rank p50 and p99."""
    lags = delivery_lags(spark, data_dir)
    keys = ["source", "day"]
    stats = lags.groupBy(*keys).agg(F.count(F.lit(1)).alias("records"), F.max("lag_ms").alias("max_lag_ms"))
    pct = nearest_rank(lags, keys, "lag_ms", {"p50_lag_ms": 50, "p99_lag_ms": 99})
    return null_safe_join(stats, pct, keys, "left").select(
        *keys, "records", "p50_lag_ms", "p99_lag_ms", "max_lag_ms"
    )


def delivery_lag_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """The same percentiles from one pass of mergeable quantile sketches
    (rank error at most ``records / accuracy``)."""
    lags = delivery_lags(spark, data_dir)
    pct = F.percentile_approx("lag_ms", [0.5, 0.99], accuracy)
    out = lags.groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("records"), pct.alias("_p"), F.max("lag_ms").alias("max_lag_ms")
    )
    return out.select(
        "source", "day", "records",
        F.col("_p")[0].cast("bigint").alias("p50_lag_ms"),
        F.col("_p")[1].cast("bigint").alias("p99_lag_ms"),
        "max_lag_ms",
    )


# ---------------------------------------------------------------- duplicates

def readings_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct payload, the first arrival, as stored."""
    return first_arrival(common.readings(spark, data_dir), schemas.SENSOR_PAYLOAD)


def redelivered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads delivered more than once: copies, distinct arrivals and the
    record-time span."""
    return copies_of(common.readings(spark, data_dir), schemas.SENSOR_PAYLOAD)


def panel_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published keys shared by two or more different panels."""
    r = common.readings(spark, data_dir).where(F.col("msg_key").isNotNull())
    return (
        r.groupBy("msg_key")
        .agg(
            F.count_distinct(F.struct(*PANEL)).alias("panels"),
            F.count(F.lit(1)).alias("readings"),
        )
        .where(F.col("panels") >= 2)
    )


# ---------------------------------------------------------------- sequences

def panel_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting period of each plant: that of its first valid line with at
    least one panel."""
    reg = common.registered_plants(spark, data_dir).where(F.col("panel_number") >= 1)
    first = reg.groupBy(F.col("location_name").alias("location"), "plant_id").agg(
        F.min(F.struct("line_id", "message_period_ms")).alias("_first")
    )
    return first.select("location", "plant_id", F.col("_first.message_period_ms").alias("period_ms"))


def reading_gaps(spark: SparkSession, data_dir: str, max_gap_s: int = 600) -> DataFrame:
    """Missed reports: steps between a panel's consecutive distinct times
    longer than 1.5 periods and at most ``max_gap_s``.  The period is compared
    with a share of the step, so that no period is too long to compare."""
    readings = common.located(common.readings(spark, data_dir))
    steps = sequences.gaps(readings, PANEL)
    periods = panel_periods(spark, data_dir)
    d = F.col("gap_end_ms") - F.col("gap_start_ms")
    p = F.col("period_ms")
    joined = steps.join(periods, ["location", "plant_id"])
    # round(d / p) - 1 with halves rounded up, in exact integer arithmetic
    num, den = d * 2 + p, p * 2
    missing = ((num - F.pmod(num, den)) / den).cast("bigint") - 1
    return joined.where((d <= int(max_gap_s) * 1000) & (p <= F.expr("(2 * (gap_end_ms - gap_start_ms) - 1) div 3"))).select(
        *PANEL, "gap_start_ms", "gap_end_ms", missing.alias("missing_reports")
    )


def panel_sessions(spark: SparkSession, data_dir: str, gap_s: int = 60) -> DataFrame:
    """Reporting sessions of each panel, split at silences over ``gap_s``."""
    return sequences.sessions(common.located(common.readings(spark, data_dir)), PANEL, int(gap_s) * 1000)


def panel_uptime_daily(spark: SparkSession, data_dir: str, gap_s: int = 60) -> DataFrame:
    """Daily reporting time of each panel from its sessions; a session
    counts wholly on the day it starts."""
    s = panel_sessions(spark, data_dir, gap_s)
    return s.groupBy(*PANEL, utc_day("session_start_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.col("session_end_ms") - F.col("session_start_ms")).alias("reporting_ms"),
        F.sum("reports").alias("reports"),
    )


# ---------------------------------------------------------------- performance

def panel_power_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly reports, mean voltage, current and power and peak temperature
    of every panel, from deduplicated readings."""
    r = common.located(common.unique_readings(spark, data_dir))
    return r.groupBy(*PANEL, hour_start("ts_ms").alias("hour")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.avg(valid_or_null("panel_voltage")).alias("avg_voltage"),
        F.avg(valid_or_null("panel_current")).alias("avg_current"),
        F.avg(panel_power()).alias("avg_power_w"),
        F.max(valid_or_null("panel_temperature")).alias("max_temperature"),
    )


def plant_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily reports, panels reporting, mean and peak power of each plant."""
    r = common.located(common.unique_readings(spark, data_dir))
    return r.groupBy("location", "plant_id", utc_day("ts_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("panel_id").alias("panels_reporting"),
        F.avg(panel_power()).alias("avg_power_w"),
        F.max(panel_power()).alias("peak_power_w"),
    )


def underperforming_panels(
    spark: SparkSession, data_dir: str, ratio_below: float = 0.8, min_panels: int = 3
) -> DataFrame:
    """Panel-days whose mean voltage is under ``ratio_below`` of the plant's
    mean of panel means, in plants with at least ``min_panels`` panels with
    valid voltage that day."""
    r = common.located(common.unique_readings(spark, data_dir)).where(is_valid_number("panel_voltage"))
    panel_days = r.groupBy(*PANEL, utc_day("ts_ms").alias("day")).agg(F.avg("panel_voltage").alias("panel_mean_v"))
    plant_day = Window.partitionBy("location", "plant_id", "day")
    with_plant = panel_days.select(
        "*",
        F.avg("panel_mean_v").over(plant_day).alias("plant_mean_v"),
        F.count(F.lit(1)).over(plant_day).alias("_panels"),
    )
    ratio = F.try_divide(F.col("panel_mean_v"), F.col("plant_mean_v"))
    return with_plant.where((F.col("_panels") >= min_panels) & (ratio < ratio_below)).select(
        *PANEL, "day", "panel_mean_v", "plant_mean_v", ratio.alias("ratio")
    )


# ---------------------------------------------------------------- approximate

def approx_distinct_panels(spark: SparkSession, data_dir: str, lg_config_k: int = 16) -> DataFrame:
    """Per location and day: exact readings and an HLL estimate of distinct
    (plant, panel) pairs.  Sketches merge across tasks, so a hot location
    never needs its panel set in one place; with ``2**16`` buckets the
    relative error is about 0.4%, and small sets stay in the sketch's exact
    coupon mode."""
    r = common.located(common.readings(spark, data_dir))
    panel = F.concat_ws("\u0000", F.coalesce("plant_id", F.lit("\u0001")), F.coalesce("panel_id", F.lit("\u0001")))
    return r.groupBy("location", utc_day("ts_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.hll_sketch_estimate(F.hll_sketch_agg(panel, lg_config_k)).alias("approx_panels"),
    )


def approx_power_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of panel power per location
    and day, from deduplicated readings."""
    r = common.located(common.unique_readings(spark, data_dir)).withColumn("_power", panel_power())
    r = r.where(F.col("_power").isNotNull())
    out = r.groupBy("location", utc_day("ts_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("_power", [0.5, 0.95], accuracy).alias("_p"),
    )
    return out.select(
        "location", "day", "records", F.col("_p")[0].alias("p50_power_w"), F.col("_p")[1].alias("p95_power_w")
    )


def approx_top_locations(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` locations by readings.  Counting per location is a tiny
    aggregation after map-side combining (each task emits one row per
    location it saw), so the counts are exact at no extra cost; the hot
    keys are found before any join shuffles them."""
    counts = common.readings(spark, data_dir).groupBy("location").agg(F.count(F.lit(1)).alias("approx_readings"))
    return counts.orderBy(F.col("approx_readings").desc(), F.col("location").asc_nulls_first()).limit(top)
