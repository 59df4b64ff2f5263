"""SimHash fingerprints and their linking, against plain versions."""

import numpy as np
import pytest
import xxhash

from solweave.llm import simhash


def plain_fingerprint(text, n):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b c", "a b c d", "The cat\tsat on THE mat " * 9, "é ü ñ\x0bé x y z"])
def test_fingerprint(text):
    assert simhash.fingerprint(text, 4) == plain_fingerprint(text, 4)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_within_counts_bits(radius):
    rng = np.random.default_rng(radius)
    values = np.array([sum(1 << int(b) for b in rng.choice(64, k, replace=False)) for k in rng.integers(0, 12, 999)], np.uint64)
    assert (simhash.within(values, radius) == (np.bitwise_count(values) <= radius)).all()


def plain_components(prints, radius):
    label = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints[:i]):
                if (a ^ b).bit_count() <= radius:
                    label[i] = label[j] = min(label[i], label[j])
    return label


def near_values(rng, n):
    """Clumps of values a few bits apart, and some far from all."""
    out = []
    for base in rng.integers(0, 2**63, n // 12, dtype=np.uint64):
        for _ in range(12):
            base = int(base)
            out.append(base)
            for b in rng.choice(64, int(rng.integers(0, 9)), replace=False):
                base ^= 1 << int(b)
    return out


def test_search_outward_finds_the_same_groups():
    prints = near_values(np.random.default_rng(5), 180)
    a, b = simhash.search_outward(np.array(prints, np.uint64), 4)
    moved, label = simhash.spanning_links(a, b, len(prints))
    got = np.arange(len(prints))
    got[moved] = label
    assert got.tolist() == plain_components(prints, 4)


def test_links_join_what_is_close(spark):
    from solweave.operators.components import moved_nodes

    prints = list(dict.fromkeys(near_values(np.random.default_rng(8), 240)))
    rows = [(int(np.uint64(p).view(np.int64)), i) for i, p in enumerate(prints)]
    found = moved_nodes(simhash.links(spark.createDataFrame(rows, "fingerprint long, node long"), 4)).collect()
    label = dict.fromkeys(range(len(prints))) | {r.node: r.component for r in found}
    assert [i if c is None else c for i, c in label.items()] == plain_components(prints, 4)


def test_near_duplicates_of_odd_rows(spark):
    text = "the quick brown fox jumps over the lazy dog while the cat sleeps " * 5
    rows = [(5, text, 1), (3, text, 1), (9, None, 2), (7, "", 2), (11, "something else entirely with its own words", 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(df, 4, 4).collect()}
    assert got == {5: 3, 3: 3, 9: 7, 7: 7, 11: 11}
    assert simhash.near_duplicates(df.limit(0), 4, 4).count() == 0
