"""Repeated passages, against marking every repeated string directly."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from solweave.llm import repeats


def plain(texts, length):
    """The removed bytes of each text, as a list of flags."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + length] for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        gone = np.zeros(len(r), bool)
        for i in range(len(r) - length + 1):
            if seen[r[i : i + length]] > 1:
                gone[i : i + length] = True
        out.append(gone.tolist())
    return out


def flags(n, spans):
    gone = [False] * n
    for s in spans:
        gone[s["start"] : s["end"]] = [True] * (s["end"] - s["start"])
    return gone


def made_up_texts(rng, length):
    letters = lambda n: "".join(rng.choice(list("abcdéf "), n))
    shared = [letters(3 * length) for _ in range(3)]
    texts = []
    for k in range(60):
        text = letters(int(rng.integers(0, 2 * length)))
        for _ in range(int(rng.integers(0, 3))):
            s = shared[int(rng.integers(3))]
            a = int(rng.integers(0, len(s) // 2))
            text += s[a : a + int(rng.integers(length // 2, 2 * length))] + letters(int(rng.integers(0, 9)))
        texts.append(text)
    return texts + [None, "", "x" * (length - 1), "x" * length, "xy" * 2 * length, "ab" * 3 * length, texts[3], texts[3], shared[0]]


@pytest.mark.parametrize("length,seed", [(40, 0), (40, 1), (100, 2), (7, 3)])
def test_equals_marking_every_string(spark, monkeypatch, length, seed):
    monkeypatch.setattr(repeats, "SORT_ROWS", 500)
    texts = made_up_texts(np.random.default_rng(seed), length)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in repeats.without_repeats(docs, length).collect()}
    for i, (text, gone) in enumerate(zip(texts, plain(texts, length))):
        raw = (text or "").encode()
        assert flags(len(raw), got[i].spans) == gone, i
        assert bytes(got[i].kept) == bytes(b for b, g in zip(raw, gone) if not g)
        assert got[i].n_bytes == len(raw)


def test_suffixes_are_sorted():
    rng = np.random.default_rng(7)
    raw = bytes(rng.choice(list(b"ab"), 3000).tolist())
    starts = rng.permutation(2900)
    first = np.array([0, 1, 500, 503])
    got = repeats.sort_suffixes(repeats.Hashed(np.frombuffer(raw, np.uint8)), starts, first, 60)
    for a, b in zip(first, [*first[1:], 2900]):
        want = sorted(starts[a:b].tolist(), key=lambda s: raw[s : s + 60])
        assert [raw[s : s + 60] for s in got[a:b]] == [raw[s : s + 60] for s in want]


def test_stored_documents(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{d}/documents.parquet")
    texts = docs.select("doc_id", "text").orderBy("doc_id").collect()
    want = plain([r.text for r in texts], 400)
    got = {r.doc_id: flags(r.n_bytes, r.spans) for r in repeats.without_repeats(docs, 400).collect()}
    assert [got[r.doc_id] for r in texts] == want
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_texts_are_shuffled_once(spark, tmp_path):
    text = F.concat(F.repeat(F.sha2((F.col("id") % 900).cast("string"), 256), 9), F.sha2(F.col("id").cast("string"), 256))
    spark.range(3000).select(F.col("id").alias("doc_id"), text.alias("text")).write.parquet(f"{tmp_path}/docs")
    found = repeats.without_repeats(spark.read.parquet(f"{tmp_path}/docs"), 400)
    rows = found.collect()
    assert len(rows) == 3000 and all(len(r.spans) == 1 and r.spans[0].start == 0 and r.spans[0].end >= 9 * 64 for r in rows)
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
