"""The corpus operators applied to the stored tables.

Each job is a function of (spark, data_dir) that reads whole tables and returns
one row per document (or query, page, piece), with digests in place of long
outputs so that results are easy to compare and store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solweave import settings
from solweave.llm import (
    chat, contamination, conversation_repair, embedding_duplicates, language_model, neighbours, packing, pages, quality, repeats,
    simhash, token_files, whitening,
)
from solweave.llm.working import stored
from solweave.operators.joins import null_safe_join
from solweave.sources.tables import read_table

QUALITY_THRESHOLD = 0.3
#: Documents whose hashed id gives this remainder never take part in training.
HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"
#: A document is contaminated if benchmark windows cover a twentieth of its words.
CONTAMINATED = "n_hit > 0 and 20 * n_hit >= n_words"


def labelled_documents(docs: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts and quality labels that a classifier learns from.  They are chosen
    by the labels alone; these are few enough to broadcast, so texts stay put."""
    labels = read_table(spark, data_dir, "labels").where(f"not ({HELD_OUT}) and quality is not null")
    labels = quality.chosen(labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").alias("label")))
    return docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good text, by a classifier trained on the
    labelled documents outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.train(labelled_documents(docs, spark, data_dir))
    return quality.scores(docs, model).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: SimHash over 4-word shingles,
    linked at 4 differing bits or fewer."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur
    more than once in the corpus."""
    return repeats.without_repeats(read_table(spark, data_dir, "documents"), 400).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, in windows of 13 words."""
    found = contamination.contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), window=13)
    return found.withColumn("n_hit", contamination.hit_words()).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), F.expr(CONTAMINATED).alias("contaminated"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), capacity=2048, end_id=0)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document under a model of six sevenths of
    them, beside a plain unigram baseline."""
    held_out = "crc32(cast(doc_id as string)) % 7 = 2"
    found = language_model.score(read_table(spark, data_dir, "documents"), f"not ({held_out})")
    return found.select("doc_id", F.expr(held_out).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, read the files back and
    return where each document lies and a checksum of its ids."""
    path = settings.run_folder(spark, "token-ids")
    token_files.write_tokens(read_table(spark, data_dir, "documents"), path, end_id=2)
    return token_files.documents_in(token_files.read_tokens(spark, path))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), "vec_id % 100 = 0", k=10)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and return digests of what is read back from the
    result: the turns, and the text that counts towards the loss."""
    done = chat.format_conversations(turns).select(
        "conv_id", "valid", chat.formatted().alias("formatted"), chat.loss_text().alias("loss"))
    back = done.withColumn("turns", chat.read_turns(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with the ``turns`` of each of ``conversations`` (distinct
    ``conv_id``), its cheapest repair and a digest of the repaired turns.  A
    conversation without turns has nothing to repair."""
    found = stored(conversation_repair.repairs(turns), "repairs")
    hashed = conversation_repair.digests(conversation_repair.repaired_turns(turns, found))
    ids = conversations.select("conv_id", F.col("conv_id").cast("string").alias("conv"))
    every = null_safe_join(null_safe_join(ids, found, ["conv"], "left"), hashed, ["conv"], "left")
    counts = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return every.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of the same label that point in nearly the same
    direction, and the one of each that is kept."""
    return embedding_duplicates.near_duplicates(read_table(spark, data_dir, "embeddings"), similarity=0.93)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in 16 uncorrelated coordinates of unit variance."""
    found = whitening.whitened(read_table(spark, data_dir, "embeddings"), components=16)
    return found.withColumn("deviation", F.col("deviation").cast("long"))
