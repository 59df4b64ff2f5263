"""Stored token ids: exact round trips, whole and in part."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from solweave.llm import token_files, tokens


@pytest.mark.parametrize("ids", [
    [], [5], [7] * 999, [1, 2] * 500, [1, 2, 3] * 400 + [1, 2], list(range(300)) * 30,
    np.random.default_rng(0).integers(0, 9, 5000).tolist(), np.random.default_rng(1).zipf(1.3, 20000).clip(0, 4999).tolist(),
])
def test_round_trip(ids):
    sequence, rules = token_files.compress(np.array(ids, np.int64), 5000)
    block = {"sequence": sequence.tobytes(), "rules": rules.tobytes(), "n_terminals": 5000,
             "rule_sizes": token_files.expansions(rules, 5000).sizes_of()[5000:].tolist()}
    assert token_files.ids_between(block, 0, len(ids)).tolist() == ids
    for a, b in ((0, 1), (len(ids) // 3, len(ids) // 2), (len(ids) - 1, len(ids))):
        if 0 <= a <= b <= len(ids):
            assert token_files.ids_between(block, a, b).tolist() == ids[a:b]
    if len(set(ids)) < 10 and len(ids) > 100:
        assert len(sequence) + 2 * len(rules) < len(ids)


def test_documents(spark, tmp_path):
    rng = np.random.default_rng(4)
    texts = [" ".join(rng.choice("the of cat, Hat running éa".split(), int(n))) for n in rng.integers(0, 60, 300)] + [None, "", "cat " * 900]
    ids = rng.permutation(len(texts)) * 3
    df = spark.createDataFrame([(int(i), t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, part string")
    token_files.write_tokens(df.repartition(5), f"{tmp_path}/ids", end_id=2, block_ids=700)
    got = token_files.documents_in(token_files.read_tokens(spark, f"{tmp_path}/ids")).orderBy("doc_id").collect()
    plain, start = Tokenizer.from_str(tokens.tokenizer_json()), 0
    for r, (doc_id, text) in zip(got, sorted(zip(ids.tolist(), texts)), strict=True):
        own = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(r) == (doc_id, start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)
    token_files.write_tokens(df.limit(0), f"{tmp_path}/none", end_id=2)
    assert token_files.documents_in(token_files.read_tokens(spark, f"{tmp_path}/none")).count() == 0


def test_ids_that_do_not_fit_are_refused():
    with pytest.raises(ValueError):
        token_files.compress(np.array([70_000]), 70_001)


def test_no_frequent_pair_is_left():
    ids = np.random.default_rng(5).zipf(1.2, 200_000).clip(0, 4999)
    sequence, rules = token_files.compress(ids, 5000)
    assert 5000 + len(rules) < token_files.SYMBOLS
    pairs, counts = np.unique(np.stack([sequence[:-1], sequence[1:]]), axis=1, return_counts=True)
    assert counts.max() < token_files.LEAST_COUNT, pairs[:, counts.argmax()]
