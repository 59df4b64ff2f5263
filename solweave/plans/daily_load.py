"""Loading the raw topics day by day into clean tables.

A load takes the log records of some UTC days and brings five tables up to date:
``readings`` and ``observations`` with each payload once, ``copies`` of either,
the ``enriched`` readings, and the ``quarantine`` of records that can't be used.
``books`` says what became of each day's records.

Copies of a payload share its own time, and so do a reading and its weather
within a bucket.  Tables are therefore partitioned by the day in the payload: a
load reads and replaces only the days its records speak of, and works each of
them out anew.  So it does not matter in which order days are loaded, how many
at once, or whether one is loaded again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solweave import schemas
from solweave.functions import epoch_ms, utc_day
from solweave.operators import enrich as E
from solweave.operators.lake import read_days, replace_days
from solweave.plans import common
from solweave.plans.readings import validation_reason
from solweave.settings import run_folder, table_path
from solweave.sources import topics
from solweave.sources.tables import save_table

POSITION = "record_ts timestamp, log_partition int, log_offset long, arrived date, day date"
FIELDS = {
    "readings": "ts_ms long, location string, panel_id string, plant_id string, panel_voltage double, panel_current double, panel_temperature double",
    "observations": "ts_ms long, location_name string, location_temperature float, location_humidity int, location_pressure int, location_cloudiness int",
}
TOPIC = {"readings": "sensors", "observations": "weather"}
PAYLOAD = {"readings": schemas.SENSOR_PAYLOAD, "observations": schemas.WEATHER_RECORD}
QUARANTINE = "topic string, log_partition int, log_offset long, record_ts timestamp, reason string, day date"
RECEIVED = "topic string, records long, day date"
BOOKS = "topic string, arrived date, loaded long, duplicates long, matched long, day date"


def schema_of(table: str) -> str:
    """Columns of ``readings``, ``observations`` and their copies."""
    return f"{FIELDS[table.removesuffix('_copies')]}, {POSITION}"


def load_days(spark: SparkSession, lake: str, records: DataFrame) -> None:
    """Load log records into the tables at ``lake``.  ``records`` holds all
    records of the days that it has any of; these days are replaced."""
    records = records.where(F.col("topic").isin("sensors", "weather"))
    received = records.groupBy("topic", utc_day(epoch_ms("record_ts")).alias("day")).agg(F.count("*").alias("records"))
    received = received.select("topic", "records", "day")
    arrived = [r[0] for r in received.select("day").distinct().collect()]
    if not arrived:
        return
    decoded = {table: _decoded(records, table) for table in TOPIC}
    held_before = read_days(spark, lake, "books", BOOKS).where(F.col("arrived").isin(arrived))
    touched = {r[0] for df in [*decoded.values(), held_before] for r in
               df.where("reason is null" if "reason" in df.columns else "true").select("day").distinct().collect()}
    days, changed, current = list(touched), {}, {}
    for table in TOPIC:
        current[table], copies = _merged(spark, lake, table, decoded[table], arrived, days)
        changed |= {table: (current[table], days), f"{table}_copies": (copies, days)}
    bad = [df.where("reason is not null").select(F.lit(TOPIC[t]).alias("topic"), "log_partition", "log_offset", "record_ts", "reason",
                                                 F.col("arrived").alias("day")) for t, df in decoded.items()]
    enriched = E.enrich(current["readings"], current["observations"]).withColumn("day", utc_day("ts_ms"))
    books = _books(current, {t: changed[f"{t}_copies"][0] for t in TOPIC})
    replace_days(spark, lake, changed | {
        "enriched": (enriched, days), "books": (books, days),
        "quarantine": (reduce(DataFrame.unionByName, bad), arrived), "received": (received, arrived)})


def _decoded(records: DataFrame, table: str) -> DataFrame:
    """The records of a topic as typed rows, with the reason why one can't be
    used; stored, so that they are decoded once."""
    of_topic = topics.topic(records, TOPIC[table])
    if table == "readings":
        rows = topics.decode_sensor_records(of_topic)
        unusable = F.coalesce(validation_reason(), F.when(F.col("ts_ms").isNull(), "bad_time"))
    else:
        rows, unusable = topics.decode_weather_records(of_topic), F.lit(None)
    rows = rows.select(*PAYLOAD[table], "record_ts", "log_partition", "log_offset", utc_day(epoch_ms("record_ts")).alias("arrived"),
                       utc_day("ts_ms").alias("day"), F.coalesce("error", unusable).alias("reason"))
    return save_table(rows, run_folder(records.sparkSession, f"decoded-{table}"))


def _merged(spark: SparkSession, lake: str, table: str, decoded: DataFrame, arrived: list, days: list) -> tuple[DataFrame, DataFrame]:
    """The first record of each payload on the touched days, and its copies."""
    held = read_days(spark, lake, table, schema_of(table), days).unionByName(
        read_days(spark, lake, f"{table}_copies", schema_of(table), days))
    every = held.where(~F.col("arrived").isin(arrived)).unionByName(decoded.where("reason is null").drop("reason"))
    first = Window.partitionBy(*PAYLOAD[table]).orderBy("record_ts", "log_partition", "log_offset")
    numbered = save_table(every.withColumn("nth", F.row_number().over(first)), run_folder(spark, f"merged-{table}"))
    return numbered.where("nth = 1").drop("nth"), numbered.where("nth > 1").drop("nth")


def _books(current: dict[str, DataFrame], copies: dict[str, DataFrame]) -> DataFrame:
    """What became of usable records, by the day they arrived and the day in
    their payload."""
    matched = E.flag_matched(current["readings"], current["observations"], keep=["arrived", "day"])
    rows = [matched.select(F.lit("sensors").alias("topic"), "arrived", "day", F.lit(1).alias("nth"), "matched"),
            current["observations"].select(F.lit("weather").alias("topic"), "arrived", "day", F.lit(1).alias("nth"), F.lit(False).alias("matched"))]
    rows += [df.select(F.lit(TOPIC[t]).alias("topic"), "arrived", "day", F.lit(2).alias("nth"), F.lit(False).alias("matched")) for t, df in copies.items()]
    return reduce(DataFrame.unionByName, rows).groupBy("topic", "arrived", "day").agg(
        F.count_if(F.col("nth") == 1).alias("loaded"), F.count_if(F.col("nth") > 1).alias("duplicates"), F.count_if("matched").alias("matched"),
    ).select("topic", "arrived", "loaded", "duplicates", "matched", "day")


def balance(spark: SparkSession, lake: str) -> DataFrame:
    """``(topic, day, records, loaded, duplicates, quarantined, matched)`` for
    each topic and day of arrival: all records are accounted for when the next
    three add up to ``records``.  ``matched`` counts loaded readings that found
    weather; it is null for weather."""
    used = read_days(spark, lake, "books", BOOKS).groupBy("topic", F.col("arrived").alias("day")).agg(
        F.sum("loaded").alias("loaded"), F.sum("duplicates").alias("duplicates"), F.sum("matched").alias("matched"))
    bad = read_days(spark, lake, "quarantine", QUARANTINE).groupBy("topic", "day").agg(F.count("*").alias("quarantined"))
    every = read_days(spark, lake, "received", RECEIVED).join(used, ["topic", "day"], "left").join(bad, ["topic", "day"], "left")
    count = lambda c: F.coalesce(c, F.lit(0).cast("long"))
    return every.select("topic", "day", "records", *[count(c).alias(c) for c in ("loaded", "duplicates", "quarantined")],
                        F.when(F.col("topic") == "sensors", count("matched")).alias("matched"))


def daily_topic_load(spark: SparkSession, data_dir: str, lake: str | None = None) -> DataFrame:
    """Load the log day by day and return the balance of every day."""
    lake = lake or table_path(spark, "daily_load")
    log = common.topic_log(spark, data_dir)
    day = utc_day(epoch_ms("record_ts"))
    for r in log.select(day.alias("day")).distinct().orderBy("day").collect():
        load_days(spark, lake, log.where(day == F.lit(r.day)))
    return balance(spark, lake)
