"""The quality classifier: tree traversal, held-out accuracy, odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from solweave.llm import quality


def test_traversal_equals_walking_each_tree():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 5)).round(1)
    y = (x[:, 1] + x[:, 3] * x[:, 0] > 0.3).astype(float)
    model = quality.fit_trees(x, y, trees=60, depth=3, bins=16)

    def walk(row):
        total = model.start
        for t in range(60):
            k = 0
            while k < 7:
                k = 2 * k + 1 + (row[model.feature[t, k]] > model.threshold[t, k])
            total += model.leaf[t, k - 7]
        return 1 / (1 + np.exp(-total))

    assert np.allclose(model.score(x), [walk(r) for r in x])
    assert ((model.score(x) > 0.5) == y).mean() > 0.9


def test_fit_without_rows_or_with_one_label():
    width = len(quality.STATISTICS)
    assert 0 < quality.fit_trees(np.zeros((0, width)), np.zeros(0)).score(np.zeros((1, width)))[0] < 1
    assert quality.fit_trees(np.zeros((9, width)), np.ones(9)).score(np.zeros((1, width)))[0] > 0.8


def test_held_out_accuracy(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{d}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{d}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    rows = docs.join(labels, "doc_id").withColumn("held", F.expr("crc32(cast(doc_id as string)) % 5 = 0"))
    model = quality.train(rows.where("not held"))
    held = quality.scores(rows.where("held"), model).join(labels, "doc_id").toPandas()
    right = (held["score"] >= 0.3) == (held["label"] == 1)
    assert right[held["label"] == 1].mean() > 0.99
    assert right[held["label"] == 0].mean() > 0.9


def test_odd_rows(spark):
    rows = [(1, None, 1), (2, "", 0), (3, "a", None), (3, "a", 1), (4, "word " * 200_000, 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, label int").withColumn("x", F.lit("clash"))
    got = quality.scores(df, quality.train(df)).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)
    by_id = {r.doc_id: r.score for r in got}
    assert by_id[1] == by_id[2]
    assert quality.scores(df.limit(0), quality.train(df.limit(0))).count() == 0
