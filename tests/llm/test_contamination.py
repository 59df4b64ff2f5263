"""Benchmark passages in documents, against a plain search."""

import re

import numpy as np
import pytest

from solweave.llm import contamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain(doc, items, n):
    lower = lambda t: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, held = lower(doc), set(), set()
    for item, text in items:
        w = lower(text)
        if item is None or not w:
            continue
        k = min(n, len(w))
        for i in range(len(w) - k + 1):
            for j in range(len(words) - k + 1):
                if words[j : j + k] == w[i : i + k]:
                    hit.update(range(j, j + k))
                    held.add(str(item))
    return len(words), len(hit), sorted(held)


@pytest.mark.parametrize("block_bytes", [10**6, 150])
def test_equals_plain_search(spark, block_bytes):
    rng = np.random.default_rng(2)
    vocabulary = ["the", "of", "Añb", "x", "rare", "Ünd", "7", "cat"]
    text = lambda n: " ".join(rng.choice(vocabulary, n))
    items = [(i, text(int(rng.integers(1, 9)))) for i in range(12)] + [(20, ""), (21, None), (None, "the of"), (22, "...")]
    items.append((30, items[0][1]))
    docs = [(i, text(int(rng.integers(0, 40))).replace(" ", ", ", 3)) for i in range(60)] + [(90, None), (91, "!"), (92, items[3][1].upper())]
    found = contamination.contamination(
        spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, item_id string"),
        spark.createDataFrame(items, "item_id long, text string"), window=5, block_bytes=block_bytes,
    ).withColumn("n_hit", contamination.hit_words()).collect()
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found}
    assert got == {i: plain(t, items, 5) for i, t in docs}
    assert sum(n > 0 for _, n, _ in got.values()) > 10


@pytest.mark.parametrize("block_bytes", [10**6, 3])
def test_rows_that_share_an_id_stay_apart(spark, block_bytes):
    docs = spark.createDataFrame([(1, "a b"), (1, "c"), (None, "a"), (None, "x")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "zz")], "item_id long, text string")
    got = contamination.contamination(docs, items, block_bytes=block_bytes).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.item_ids) for r in got) == [(0, 1, []), (0, 1, ["1"]), (1, 1, ["3"]), (1, 2, ["1", "2"])]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert contamination.contamination(docs, items.limit(0)).first().spans == []
    assert contamination.contamination(docs.limit(0), items).count() == 0
