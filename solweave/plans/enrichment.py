"""Jobs built on the enrichment join of readings to weather.

All use the match rule of :mod:`solweave.operators.enrich`: exact location,
same time bucket, record times within five minutes.  Reports that only need
to know *whether* a reading matched use the existence join; reports that need
*how many* matches use the running-count histogram; only jobs whose output is
the pairs themselves materialize them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solweave import schemas
from solweave.functions import bucket_start, epoch_ms, hour_start, panel_power, utc_day
from solweave.functions.measures import is_valid_number
from solweave.operators import enrich as E
from solweave.plans import common
from solweave.settings import table_path
from solweave.sources.tables import save_table

LATE_MS = 300_000


def enrich_history(
    spark: SparkSession, data_dir: str, period_s: int = E.DEFAULT_PERIOD_S, output: str | None = None
) -> DataFrame:
    """Stored readings left-joined to stored weather; every reading kept, -1
    where no weather matched.  The result is written as a Parquet table
    (``output``, or a fresh folder in the warehouse) and returned from it."""
    enriched = E.enrich(common.readings(spark, data_dir), common.observations(spark, data_dir), period_s)
    return save_table(enriched, output or table_path(spark, "enriched_history"))


def enrich_eager(spark: SparkSession, data_dir: str, period_s: int = E.DEFAULT_PERIOD_S) -> DataFrame:
    """The join as a record-at-a-time stream join emits it, in arrival order.

    A reading that arrives before any of its matching observations is emitted
    first with -1 measures, then once per match.  So the output is every
    matching pair, plus a -1 row for each reading that has no matching
    observation with a smaller ``arrival_seq`` (readings with no match at all
    included).  Whether one precedes it is told by an existence join on the same
    keys as the join that follows, so readings are shuffled once.
    """
    reading_cols = ["ts_ms", "location", "panel_id", "plant_id", "panel_voltage", "panel_current",
                    "panel_temperature", "arrival_seq"]
    r = E.keyed_readings(common.readings(spark, data_dir), period_s, keep=reading_cols)
    w = E.keyed_observations(common.observations(spark, data_dir), period_s, keep=schemas.WEATHER_MEASURES + ["arrival_seq"])
    c, band = F.col, F.expr(f"INTERVAL {E.BAND_S} SECONDS")
    rec = c("r._rec").outer()
    earlier = w.alias("w").where(
        (c("w._wloc") == c("r._loc").outer()) & (c("w._wbucket") == c("r._bucket").outer())
        & (c("w._wrec") >= rec - band) & (c("w._wrec") <= rec + band)
        & (c("w.w_arrival_seq") < c("r.arrival_seq").outer())
    ).select(F.lit(1))
    preceded = r.alias("r").withColumn("_preceded", earlier.exists())
    turns = F.when(c("_preceded"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    rows = preceded.withColumn("_alone", F.explode(turns))  # once for its matches, and once with none if it came first
    joined = rows.join(w.withColumn("_hit", F.lit(True)), E.match_condition() & ~c("_alone"), "left")
    return joined.where(c("_alone") | c("_hit")).select(*E.enriched_columns(F.coalesce("_hit", F.lit(False))))


def weather_coverage(spark: SparkSession, data_dir: str, period_s: int = E.DEFAULT_PERIOD_S) -> DataFrame:
    """Share of readings that found weather, per location and UTC day."""
    flagged = E.flag_matched(
        common.readings(spark, data_dir), common.observations(spark, data_dir), period_s,
        keep=["location", "ts_ms"],
    )
    return (
        flagged.groupBy("location", utc_day("ts_ms").alias("day"))
        .agg(F.count(F.lit(1)).alias("readings"), F.count_if("matched").alias("matched"))
        .withColumn("matched_share", F.col("matched") / F.col("readings"))
    )


PERIOD_SWEEP = [5, 10, 30, 60, 300, 600]


def coverage_by_period(spark: SparkSession, data_dir: str, periods: list[int] = PERIOD_SWEEP) -> DataFrame:
    """For each bucket period: readings, readings with a match, readings with
    several matches and the number of rows the join would output.  All
    periods are evaluated in one pass over the inputs."""
    hist = E.match_histogram(
        common.readings(spark, data_dir), common.observations(spark, data_dir), list(periods)
    )
    k, n = F.col("matches"), F.col("readings")
    return hist.groupBy(F.col("period_s").cast("int").alias("period_s")).agg(
        F.sum(n).alias("readings"),
        F.sum(F.when(k >= 1, n).otherwise(0)).alias("matched"),
        F.sum(F.when(k >= 2, n).otherwise(0)).alias("multi_matched"),
        F.sum(F.greatest(k, F.lit(1)) * n).alias("output_rows"),
    )


def fanout_report(spark: SparkSession, data_dir: str, period_s: int = E.DEFAULT_PERIOD_S) -> DataFrame:
    """Number of readings per (location, number of matches)."""
    hist = E.match_histogram(
        common.readings(spark, data_dir), common.observations(spark, data_dir), period_s,
        group_cols=["location"],
    )
    return hist.groupBy("location", "matches").agg(F.sum("readings").alias("readings"))


def panel_heat_vs_air(spark: SparkSession, data_dir: str, period_s: int = E.DEFAULT_PERIOD_S) -> DataFrame:
    """How much hotter each panel runs than the air, per day, over the
    matching pairs that have both temperatures."""
    pairs = E.match_pairs(
        common.readings(spark, data_dir), common.observations(spark, data_dir), period_s,
        reading_cols=["location", "plant_id", "panel_id", "ts_ms", "panel_temperature"],
        obs_cols=["location_temperature"],
    )
    valid = pairs.where(is_valid_number("panel_temperature") & F.col("w_location_temperature").isNotNull())
    excess = F.col("panel_temperature") - F.col("w_location_temperature").cast("double")
    return valid.groupBy("location", "plant_id", "panel_id", utc_day("ts_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(excess).alias("avg_excess_c"),
        F.max(excess).alias("max_excess_c"),
    )


def cloud_impact(spark: SparkSession, data_dir: str, period_s: int = E.DEFAULT_PERIOD_S) -> DataFrame:
    """Pearson correlation of panel current and cloud cover per location,
    over matched pairs of deduplicated readings."""
    pairs = E.match_pairs(
        common.unique_readings(spark, data_dir), common.observations(spark, data_dir), period_s,
        reading_cols=["location", "panel_current"], obs_cols=["location_cloudiness"],
    )
    valid = pairs.where(is_valid_number("panel_current") & F.col("w_location_cloudiness").isNotNull())
    x, y = F.col("panel_current"), F.col("w_location_cloudiness").cast("double")
    agg = valid.groupBy("location").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_pop(x, y).alias("_cov"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
    )
    defined = (F.col("pairs") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    r = F.try_divide(F.col("_cov"), F.sqrt(F.col("_vx") * F.col("_vy")))
    return agg.select("location", "pairs", F.when(defined, r).alias("pearson_r"))


def fleet_daily_report(spark: SparkSession, data_dir: str, period_s: int = E.DEFAULT_PERIOD_S) -> DataFrame:
    """One line per UTC day: readings, panels and plants reporting, share of
    readings with weather and share that arrived late."""
    flagged = E.flag_matched(
        common.readings(spark, data_dir), common.observations(spark, data_dir), period_s,
        keep=["location", "plant_id", "panel_id", "ts_ms", "record_ts"],
    )
    has_loc = F.col("location").isNotNull()
    late = (epoch_ms("record_ts") - F.col("ts_ms")) > LATE_MS
    return flagged.groupBy(utc_day("ts_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct(F.when(has_loc, F.struct("location", "plant_id", "panel_id"))).alias("panels"),
        F.count_distinct(F.when(has_loc, F.struct("location", "plant_id"))).alias("plants"),
        (F.count_if("matched") / F.count(F.lit(1))).alias("matched_share"),
        (F.count_if(late) / F.count(F.lit(1))).alias("late_share"),
    )


def enriched_hourly_rollup(spark: SparkSession, data_dir: str, period_s: int = E.DEFAULT_PERIOD_S) -> DataFrame:
    """Hourly rollup of the enriched rows per location: rows, rows with
    weather, mean panel power and mean cloud cover of the matched rows."""
    enriched = E.enrich(
        common.readings(spark, data_dir), common.observations(spark, data_dir), period_s,
        with_match_flag=True,
    )
    m = F.col("weather_matched")
    return enriched.groupBy("location_name", hour_start("ts_ms").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(m).alias("matched_rows"),
        F.avg(panel_power()).alias("avg_power_w"),
        F.avg(F.when(m, F.col("location_cloudiness"))).alias("avg_cloudiness"),
    )


def join_key_skew(
    spark: SparkSession, data_dir: str, period_s: int = E.DEFAULT_PERIOD_S, top: int = 20
) -> DataFrame:
    """The ``top`` (location, bucket) keys by the number of pairs they would
    produce (readings x observations, ignoring the record-time band).

    Both sides are reduced to counts per key before they meet, so the cost
    is two aggregations and a join of counts, never the pairs.
    """
    pms = E._period_ms(period_s)
    r = (
        common.located(common.readings(spark, data_dir))
        .groupBy("location", bucket_start("ts_ms", pms).alias("bucket_ms"))
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    w = (
        common.located(common.observations(spark, data_dir), "location_name")
        .groupBy(F.col("location_name").alias("location"), bucket_start("ts_ms", pms).alias("bucket_ms"))
        .agg(F.count(F.lit(1)).alias("observations"))
    )
    pairs = r.join(w, ["location", "bucket_ms"]).withColumn("pairs", F.col("readings") * F.col("observations"))
    order = [F.col("pairs").desc(), F.col("location").asc(), F.col("bucket_ms").asc()]
    return pairs.orderBy(*order).limit(top)
