"""Reading the stored tables, batch or streaming, with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solweave import schemas

SCHEMAS = {
    "plant_lines": schemas.PLANT_LINES,
    "panel_readings": schemas.PANEL_READINGS,
    "weather_obs": schemas.WEATHER_OBS,
    "weather_responses": schemas.WEATHER_RESPONSES,
    "topic_records": schemas.TOPIC_RECORDS,
    "weather_polls": schemas.WEATHER_POLLS,
}


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table stored as ``<data_dir>/<name>.parquet``.

    Known tables are read with their declared schema, so a scan reads only the
    columns a job uses and never infers types.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_location(data_dir, name))


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return the stored
    table.  An existing table at ``path`` is never replaced: the write fails.

    Returning the read-back table means callers see exactly what was
    committed, and later steps start from the written files rather than
    recomputing the lineage.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
