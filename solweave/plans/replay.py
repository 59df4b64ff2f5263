"""Replaying the poller's log against the weather history."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solweave import schemas
from solweave.plans import common
from solweave.plans.weather import fill_defaults
from solweave.settings import table_path
from solweave.sources import topics
from solweave.sources.responses import parse_responses
from solweave.sources.tables import read_table, save_table


def check_polls(polls: DataFrame, history: DataFrame) -> DataFrame:
    """Each poll's weather record and its ``outcome``: ``failed`` without one,
    ``stored`` if the history has it, ``altered`` if the history has other
    measures for its place and time, else ``lost``.  Missing measures count as
    0, and copies in the history change nothing."""
    parsed = parse_responses(polls)
    measures = F.struct(*schemas.WEATHER_MEASURES)
    known = fill_defaults(common.located(history, "location_name")).groupBy("location_name", "ts_ms").agg(F.collect_set(measures).alias("_known"))
    found = parsed.join(known, ["location_name", "ts_ms"], "left")
    outcome = (F.when(F.col("error").isNotNull(), "failed").when(F.array_contains("_known", measures), "stored")
               .when(F.col("_known").isNotNull(), "altered").otherwise("lost"))
    return found.select("response_id", *schemas.WEATHER_RECORD, outcome.alias("outcome"))


def republished(spark: SparkSession, topic_path: str) -> DataFrame:
    """Weather records on the topic at ``topic_path``; none if it is new."""
    try:
        records = spark.read.parquet(topic_path).where(F.col("topic") == "weather")
    except AnalysisException:
        return spark.createDataFrame([], schemas.WEATHER)
    place = {c: F.lit(None) for c in ("log_partition", "log_offset")}
    return topics.decode_weather_records(records.withColumns(place)).select(*schemas.WEATHER_RECORD)


def weather_replay_check(spark: SparkSession, data_dir: str, topic_path: str | None = None) -> DataFrame:
    """Check every stored poll and publish the lost records, each once, to the
    weather topic at ``topic_path``.  What is already there counts as history, so
    another run finds nothing lost and publishes nothing."""
    topic_path = topic_path or table_path(spark, "topics")
    history = common.observations(spark, data_dir).select(*schemas.WEATHER_RECORD).unionByName(republished(spark, topic_path))
    checked = save_table(check_polls(read_table(spark, data_dir, "weather_polls"), history), table_path(spark, "weather_replay"))
    lost = checked.where("outcome = 'lost'").select(*schemas.WEATHER_RECORD).distinct()
    topics.append_to_topic(topics.weather_records(lost), topic_path, "weather")
    return checked.select("response_id", "location_name", "ts_ms", "outcome")
