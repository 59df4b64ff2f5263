"""The stages one after another on the stored documents."""

import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{d}/documents.parquet")
    last = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, d).checkpoint()
        assert kept.schema.names == docs.schema.names and 0.5 * last < kept.count() <= last, name
        docs, last = kept, kept.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, d)
    assert packed.select("doc_id").distinct().count() == last
    assert docs.where(F.col("text").contains("�")).count() == 0


def test_rows_without_an_id_or_with_a_repeated_one(spark):
    """Made-up texts of random words, long enough to be cut if seen twice."""
    rng = np.random.default_rng(5)
    a, b, c, d = (" ".join(f"w{k}" for k in rng.integers(0, 10**6, 120)) for _ in range(4))
    rows = [(1, a), (1, a), (None, b), (None, b), (None, c), (2, d), (3, d), (2, c + " more")]
    docs = spark.createDataFrame([(i, t, "en", "x", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    once = corpus_pipeline.drop_near_duplicates(spark, docs, "").checkpoint()
    assert sorted((r.doc_id or 0, r.text) for r in once.collect()) == sorted([(1, a), (0, b), (2, d), (2, c + " more")])
    cut = corpus_pipeline.cut_repeated_passages(spark, once, "")
    assert sorted((r.doc_id or 0, r.text) for r in cut.collect()) == sorted((r.doc_id or 0, r.text) for r in once.collect())
    whole = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    item = spark.read.parquet(f"{whole}/benchmark.parquet").where("length(text) > 100").first().text
    mixed = docs.limit(0).union(spark.createDataFrame([(None, item, "en", "x", 1), (None, a, "en", "x", 1), (4, item, "en", "x", 1), (4, b, "en", "x", 1)], docs.schema))
    assert sorted(r.text for r in corpus_pipeline.drop_contaminated(spark, mixed, whole).collect()) == sorted([a, b])


def test_cut_passages(spark):
    """Made-up texts that share 55 short words, or 30, or characters without blanks."""
    rng = np.random.default_rng(6)
    words = lambda n: " ".join(f"{k:x}" for k in rng.integers(4096, 65536, n))
    long, short, signs = words(55), words(30), "".join(chr(k) for k in rng.integers(0x4E00, 0x9FFF, 150))
    assert len(long) < 400
    texts = [f"Ä{long}ö one", f"Ö{long}ß two \ufffd", f"a {short} b", f"c {short} d \ufffd", f"一{signs}丁", f"七{signs}万", None, ""]
    docs = spark.createDataFrame([(i, t, -i) for i, t in enumerate(texts)], "doc_id long, text string, ROW_KEY long").withColumn("n_chars", F.length("text"))
    got = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert got.columns == docs.columns
    rows = {r.doc_id: r for r in got.collect()}
    assert [rows[i].text for i in range(8)] == ["Äö one", "Öß two \ufffd", texts[2], texts[3], "一丁", "七万", "", ""]
    assert all(r.ROW_KEY == -i and r.n_chars == len(r.text) for i, r in rows.items())
    once = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert {r.doc_id: r.ROW_KEY for r in once.collect()} == {i: -i for i in range(7)}
