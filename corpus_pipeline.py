"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns them in
the same columns; the last returns their places in the packed sequences.  A
stage's result is written as Parquet and read again by the next, so a lost
executor never costs more than one stage.  Stages tell rows apart by keys of
their own, so documents without an id or with a repeated one are kept apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solweave.llm import contamination, packing, quality, repeats, simhash
from solweave.llm.queries import CONTAMINATED, QUALITY_THRESHOLD, labelled_documents
from solweave.llm.working import free_name, stored, with_row_keys
from solweave.sources.tables import read_table

#: A repeated passage is cut from so many words on.
PASSAGE_WORDS = 50
#: Bytes that repeat in any such passage: words and their blanks take four bytes each, and mostly more.
PASSAGE_BYTES = 200


def drop_poor_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.accepted(docs, quality.train(labelled_documents(docs, spark, data_dir)), QUALITY_THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep one row: that with the smallest id."""
    key = free_name(docs, "row_key")
    rows = with_row_keys(docs, key)
    ids = rows.select(F.col(key).alias("row_key"), "doc_id")
    groups = simhash.near_duplicates(rows.select(F.col(key).alias("row_key"), "text"), shingle_words=4, radius=4, doc_id="row_key").select(
        F.col("doc_id").alias("row_key"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = ids.join(groups, "row_key").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select(F.col("first.row_key").alias(key)), key, "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of :data:`PASSAGE_WORDS` words or more that occur more than once."""
    key = free_name(docs, "row_key")
    rows = with_row_keys(docs, key)
    kept = repeats.without_repeats(rows.select(F.col(key).alias("doc_id"), "text"), PASSAGE_BYTES, PASSAGE_WORDS).select(
        F.col("doc_id").alias(key), F.col("kept").cast("string").alias("text"))
    return rows.drop("text").join(kept, key).withColumn("n_chars", F.length("text")).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold too much benchmark text."""
    key = free_name(docs, "row_key")
    rows = with_row_keys(docs, key)
    found = contamination.contamination(
        rows.select(F.col(key).alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"), window=13)
    bad = found.withColumn("n_hit", contamination.hit_words()).where(CONTAMINATED).select(F.col("doc_id").alias(key))
    return rows.join(bad, key, "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.pack(docs, capacity=2048, end_id=0)


STAGES = [
    ("quality classifier", drop_poor_text),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
