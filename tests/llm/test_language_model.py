"""The n-gram model: exact counts, true probabilities, gain on held-out text."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from solweave.llm import language_model as lm


def counted(texts, order=3):
    """How often each n-gram stands in lists of tokens, and the totals of words."""
    grams = Counter(tuple(t[i : i + k]) for t in texts for k in range(1, order + 1) for i in range(len(t) - k + 1))
    words = [c for g, c in grams.items() if len(g) == 1]
    return grams, (sum(words), len(words), words.count(1), words.count(2))


def plain(text, grams, totals, order=3):
    """The probability of each token of a text, from the shortest context to the longest."""
    n, words, once, twice = totals
    discount = once / (once + 2 * twice) if once and twice else 0.5
    out = []
    for i, token in enumerate(text):
        p = (grams[(token,)] - discount if grams[(token,)] else max(discount * words, 1)) / n
        for k in range(1, min(order - 1, i) + 1):
            context = tuple(text[i - k : i])
            p = (grams[(*context, token)] + lm.BACKOFF[k - 1] * p) / (grams[context] + lm.BACKOFF[k - 1])
        out.append(p)
    return np.array(out)


def automaton(text, grams, totals, order=3):
    """The automaton for a single text, with its n-grams numbered as they come."""
    numbers = {}
    labels = np.array([[numbers.setdefault(tuple(text[i - k : i + 1]), len(numbers)) if i >= k else 0 for i in range(len(text))]
                       for k in range(order)])
    return lm.Automaton(labels, np.arange(len(text)), np.array([grams[g] for g in numbers]), totals), list(numbers)


def test_probabilities_after_any_context_sum_to_one():
    rng = np.random.default_rng(1)
    text = [*rng.choice(6, 4000, p=[0.4, 0.2, 0.2, 0.1, 0.05, 0.05]).tolist(), lm.END]
    grams, totals = counted([text])
    for context in ([], [0], [5], [0, 0], [1, 0], [0, 1, 2], [4, 5], [9, 0], [0, 9]):
        total = 0
        for word in [*range(6), lm.END, "unseen"]:
            whole, _ = automaton([*context, word], grams, totals)
            before = automaton(context, grams, totals)[0].walk(np.array([len(context)]))[0] if context else 0
            total += 10 ** (whole.walk(np.array([len(context) + 1]))[0] - before)
        assert total == pytest.approx(1, abs=1e-6)


def test_states_and_failure_arcs():
    """Each state is the longest context that training has; each step costs what plain sums say."""
    rng = np.random.default_rng(4)
    grams, totals = counted([[*rng.geometric(0.3, 40).tolist(), lm.END] for _ in range(30)])
    text = [*rng.geometric(0.2, 300).tolist(), lm.END]
    machine, names = automaton(text, grams, totals)
    state = np.array([machine.root])
    for i, p in enumerate(plain(text, grams, totals)):
        cost, state = machine.follow(state, np.array([i]))
        known = [tuple(text[i - k : i + 1]) for k in (1, 0) if i >= k and grams[tuple(text[i - k : i + 1])]]
        assert [*names, ()][state[0]] == (known[0] if known else ())
        assert cost[0] == pytest.approx(np.log10(p))


def test_counts_and_base_score(spark):
    texts = ["The cat sat", " the  the\tDOG ", None, "", "zebra the cat", "é É the", "cat " * 50]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    tokens = [[*(w.decode() for w in (t or "").encode().lower().split()), lm.END] for t in texts]
    seen = Counter(w for i, t in enumerate(tokens) if i != 4 for w in t)
    n, v = sum(seen.values()), len(seen)
    for r in lm.score(docs, "doc_id != 4").collect():
        t = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(w in seen for w in t), n)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in t))
        assert r.score < 0
    assert lm.score(docs, "false").count() == len(texts)
    assert lm.score(docs.limit(0), "true").count() == 0


def test_chunks_and_parts_add_up(spark, monkeypatch):
    """Scores from many chunks and parts, against plain counts."""
    monkeypatch.setattr(lm, "CHUNK_BYTES", 100)
    monkeypatch.setattr(lm, "PART_BYTES", 50)
    monkeypatch.setattr(lm, "STRETCH", 7)
    rng = np.random.default_rng(2)
    texts = [[f"w{k}" for k in rng.geometric(0.2, int(rng.integers(0, 30)))] for _ in range(80)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    texts = [[*t, lm.END] for t in texts]
    grams, totals = counted([t for i, t in enumerate(texts) if i % 4 != 1])
    got = {r.doc_id: r for r in lm.score(docs, "doc_id % 4 != 1").collect()}
    for i, t in enumerate(texts):
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(t), sum((w,) in grams for w in t), totals[0])
        assert got[i].score == pytest.approx(np.log10(plain(t, grams, totals)).sum())


def test_rare_ngrams_count_in_a_large_corpus(spark):
    """Two sightings of a phrase among 300,000 tokens."""
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(f"w{k}" for k in rng.integers(0, 3000, 1000)) + " red green blue" * (i < 2)) for i in range(300)]
    docs = spark.createDataFrame([*rows, (-1, "red green blue"), (-2, "blue green red")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in lm.score(docs, "doc_id >= 0").where("doc_id < 0").collect()}
    assert got[-1] > got[-2] + 2


def test_better_than_base_on_held_out_text(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held = lm.score(docs, "doc_id % 7 != 2").where("doc_id % 7 = 2").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > 0.9 * held[1]
