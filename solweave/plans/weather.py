"""Jobs over weather observations and the weather service's responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solweave import schemas
from solweave.functions import hour_start, utc_day
from solweave.functions.names import fold_name
from solweave.operators import sequences
from solweave.operators.dedup import first_arrival
from solweave.operators.joins import null_safe_join
from solweave.operators.upsert import partitions_in, read_partitions, replace_partitions, table_exists
from solweave.plans import common
from solweave.settings import table_path
from solweave.sources import topics
from solweave.sources.responses import parse_responses
from solweave.sources.tables import save_table


def fill_defaults(obs: DataFrame) -> DataFrame:
    """Null measures become the record default 0; other columns unchanged."""
    cols = []
    for c, t in obs.dtypes:
        if c in schemas.WEATHER_MEASURES:
            cols.append(F.coalesce(F.col(c), F.lit(0).cast(t)).alias(c))
        else:
            cols.append(F.col(c))
    return obs.select(*cols)


def weather_defaults_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation row with omitted measures set to 0."""
    return fill_defaults(common.observations(spark, data_dir))


def weather_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct weather record, the first arrival, as stored."""
    return first_arrival(common.observations(spark, data_dir), schemas.WEATHER_RECORD)


def weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly observations and mean measures per place, nulls skipped."""
    w = common.located(common.unique_observations(spark, data_dir), "location_name")
    return w.groupBy("location_name", hour_start("ts_ms").alias("hour")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg(F.col("location_temperature").cast("double")).alias("avg_temperature"),
        F.avg("location_humidity").alias("avg_humidity"),
        F.avg("location_pressure").alias("avg_pressure"),
        F.avg("location_cloudiness").alias("avg_cloudiness"),
    )


def weather_poll_gaps(spark: SparkSession, data_dir: str, gap_s: int = 30, max_gap_s: int = 3600) -> DataFrame:
    """Interruptions of each place's feed: steps between its consecutive
    distinct observation times over ``gap_s`` and at most ``max_gap_s``
    (longer silences mean the poller was off)."""
    w = common.located(common.observations(spark, data_dir), "location_name")
    g = sequences.gaps(w, ["location_name"])
    d = F.col("gap_end_ms") - F.col("gap_start_ms")
    return g.where((d > int(gap_s) * 1000) & (d <= int(max_gap_s) * 1000)).withColumn("gap_ms", d)


# ---------------------------------------------------------------- ingest

def ingest_responses(
    responses: DataFrame, topic_path: str, failures_path: str, topic_name: str = "weather"
) -> DataFrame:
    """The weather module's job on stored responses.

    Responses are parsed once into a staging table (a second action must
    never see different results), successful records are appended to the
    weather topic keyed by the returned name, failures are written with
    their reason, and every response is returned exactly once.
    """
    spark = responses.sparkSession
    parsed = save_table(parse_responses(responses), table_path(spark, "weather_ingest_parsed"))
    good = parsed.where(F.col("error").isNull())
    topics.append_to_topic(topics.weather_records(good, key="msg_key"), topic_path, topic_name)
    parsed.where(F.col("error").isNotNull()).write.mode("append").parquet(failures_path)
    return parsed


def weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every stored response into a keyed record or a failure."""
    return ingest_responses(
        common.responses(spark, data_dir),
        table_path(spark, "topics"),
        table_path(spark, "weather_failures"),
    )


def parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses with their parse result, without publishing."""
    return parse_responses(common.responses(spark, data_dir), keep=("requested_location", "fetched_ms", "status"))


def weather_response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily successes and each kind of failure per requested location."""
    r = parsed_responses(spark, data_dir)
    ok = F.col("error").isNull()
    good_status = F.col("status").between(200, 299)
    return r.groupBy("requested_location", utc_day("fetched_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(ok).alias("ok"),
        F.count_if(F.col("status").isNull()).alias("transport_errors"),
        F.count_if(F.col("status").isNotNull() & ~good_status).alias("http_errors"),
        F.count_if(good_status & ~ok).alias("parse_errors"),
    )


def weather_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """(requested, returned) name pairs of successful responses that differ,
    and whether they agree after folding.  Folding runs on the distinct
    pairs only."""
    r = parsed_responses(spark, data_dir).where(F.col("error").isNull())
    pairs = (
        r.where(F.col("requested_location") != F.col("location_name"))
        .groupBy("requested_location", F.col("location_name").alias("returned_name"))
        .agg(F.count(F.lit(1)).alias("responses"))
    )
    same = fold_name("requested_location") == fold_name("returned_name")
    return pairs.withColumn("same_after_folding", same)


# ---------------------------------------------------------------- reconcile

def reconcile(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct weather records of two sides with their row counts on each
    (0 when absent).  Each side is reduced to counts before the join."""
    keys = schemas.WEATHER_RECORD
    ca = fill_defaults(a.select(*keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("in_history"))
    cb = fill_defaults(b.select(*keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("in_topic"))
    both = null_safe_join(ca, cb, keys, "full")
    return both.select(
        *keys,
        F.coalesce("in_history", F.lit(0)).alias("in_history"),
        F.coalesce("in_topic", F.lit(0)).alias("in_topic"),
    )


def reconcile_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather history against the weather records on the topic."""
    decoded = topics.decode_weather_records(topics.topic(common.topic_log(spark, data_dir), "weather"))
    return reconcile(common.observations(spark, data_dir), decoded.where(F.col("error").isNull()))


# ---------------------------------------------------------------- current weather

CURRENT_COLUMNS = ["location_name", "ts_ms", "arrival_seq"] + schemas.WEATHER_MEASURES
CURRENT_PARTITIONS = 16


def latest_per_place(obs: DataFrame) -> DataFrame:
    """One row per non-null place: greatest ts_ms, ties to greatest
    arrival_seq; null measures as 0.  One aggregation with map-side
    combining, so a busy place never gathers its rows in one task."""
    w = fill_defaults(obs.where(F.col("location_name").isNotNull()).select(*CURRENT_COLUMNS))
    best = F.max(F.struct("ts_ms", "arrival_seq", *schemas.WEATHER_MEASURES)).alias("_b")
    return w.groupBy("location_name").agg(best).select(
        "location_name", *[F.col(f"_b.{c}").alias(c) for c in CURRENT_COLUMNS[1:]]
    )


def _bucket_of(name_col: str) -> F.Column:
    return F.pmod(F.xxhash64(F.col(name_col)), F.lit(CURRENT_PARTITIONS)).cast("int")


def upsert_current_weather(spark: SparkSession, table: str, observations: DataFrame) -> DataFrame:
    """Merge ``observations`` into the current-weather table at ``table``.

    The table is partitioned by a hash of the place name; only partitions of
    places in the update are rewritten.  An older observation never replaces
    a newer one, so merging slices in any order, or a slice twice, ends in
    the same table."""
    update = latest_per_place(observations).withColumn("_part", _bucket_of("location_name"))
    if table_exists(spark, table):
        current = read_partitions(spark, table, partitions_in(update, "_part")).select(*update.columns)
        update = latest_per_place(current.unionByName(update).drop("_part")).withColumn(
            "_part", _bucket_of("location_name")
        )
    replace_partitions(update, table, "_part")
    return read_current_weather(spark, table)


def read_current_weather(spark: SparkSession, table: str) -> DataFrame:
    return read_partitions(spark, table).select(*CURRENT_COLUMNS)
