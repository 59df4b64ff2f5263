"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solweave import schemas
from solweave.operators.dedup import first_arrival
from solweave.sources.registry import parse_plant_lines, valid_plants
from solweave.sources.tables import read_table


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "panel_readings")


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_obs")


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_responses")


def topic_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


def plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registry line, parsed."""
    return parse_plant_lines(read_table(spark, data_dir, "plant_lines"))


def registered_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the registry lines that parsed."""
    return valid_plants(plants(spark, data_dir))


def unique_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with redeliveries and repeats collapsed to the first arrival."""
    return first_arrival(readings(spark, data_dir), schemas.SENSOR_PAYLOAD)


def unique_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations with redeliveries and repeats collapsed to the first arrival."""
    return first_arrival(observations(spark, data_dir), schemas.WEATHER_RECORD)


def located(df: DataFrame, col: str = "location") -> DataFrame:
    return df.where(F.col(col).isNotNull())
