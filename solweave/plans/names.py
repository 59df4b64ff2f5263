"""Place-name hygiene: the join matches names exactly, so spellings that
differ in blanks, Unicode composition or case silently lose weather.  These
jobs find such spellings and resolve them to one canonical name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solweave.functions.names import fold_name
from solweave.operators.components import connected_components
from solweave.plans import common
from solweave.settings import run_folder
from solweave.sources.responses import parse_responses
from solweave.sources.tables import save_table

SOURCES = ["registry", "readings", "weather", "requests"]


def named_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(name, source)`` for every non-null name in the four sources."""
    parts = [
        common.registered_plants(spark, data_dir).select(F.col("location_name").alias("name"), F.lit("registry")),
        common.readings(spark, data_dir).select(F.col("location").alias("name"), F.lit("readings")),
        common.observations(spark, data_dir).select(F.col("location_name").alias("name"), F.lit("weather")),
        common.responses(spark, data_dir).select(F.col("requested_location").alias("name"), F.lit("requests")),
    ]
    out = parts[0].toDF("name", "source")
    for p in parts[1:]:
        out = out.unionByName(p.toDF("name", "source"))
    return out.where(F.col("name").isNotNull())


def location_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact names whose folded form is shared with another exact name, with
    the sources each occurs in.  Sources are reduced to distinct names before
    folding, so the UDF sees each name once."""
    names = named_sources(spark, data_dir).groupBy("name").agg(
        *[F.max(F.col("source") == s).alias(f"in_{s}") for s in SOURCES]
    )
    folded = names.withColumn("folded", fold_name("name"))
    shared = folded.groupBy("folded").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return folded.join(shared, "folded", "left_semi").select(
        "folded", F.col("name").alias("variant"), *[f"in_{s}" for s in SOURCES]
    )


def location_alias_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place name with the canonical (smallest) name of its group.

    Names are linked when they fold alike or when a successful response
    returned one for a request of the other; links are followed transitively
    with distributed label propagation.  Names that fold alike are linked to
    the smallest of them (a star), never pairwise."""
    parsed = parse_responses(common.responses(spark, data_dir), keep=("requested_location",))
    returned = save_table(  # distinct pairs: few, and needed three times
        parsed.groupBy("requested_location", "location_name").agg(F.min("error").alias("error")), run_folder(spark, "returned-names")
    ).where(F.col("location_name").isNotNull())
    nodes = (
        named_sources(spark, data_dir).select("name")
        .unionByName(returned.select(F.col("location_name").alias("name")))
        .where(F.col("name").isNotNull())
        .distinct()
    )
    folded = nodes.withColumn("folded", fold_name("name"))
    stars = folded.join(
        folded.groupBy("folded").agg(F.min("name").alias("hub")), "folded"
    ).select(F.col("name").alias("src"), F.col("hub").alias("dst"))
    requests = returned.select(F.col("requested_location").alias("src"), F.col("location_name").alias("dst"))
    edges = stars.unionByName(requests).where(F.col("src") != F.col("dst")).distinct()
    labels = connected_components(nodes.select(F.col("name").alias("node")), edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("name"), F.col("component").alias("canonical"), "members"
    )
