"""Packing: exact pieces, legal sequences, true lower bounds."""

import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from solweave.llm import packing, tokens


def fewest_by_trial(sizes, capacity):
    """Fewest bins by trying every set of items that fits, smallest first."""
    def fits(items, bins):
        if not items:
            return True
        if not bins:
            return False
        first, rest = items[0], items[1:]
        for n in range(len(rest), -1, -1):
            for more in combinations(range(len(rest)), n):
                if first + sum(rest[i] for i in more) <= capacity and fits(
                        [x for i, x in enumerate(rest) if i not in more], bins - 1):
                    return True
        return False

    return next(k for k in range(len(sizes) + 1) if fits(sorted(sizes, reverse=True), k))


@pytest.mark.parametrize("seed", range(25))
def test_bound_is_never_above_the_best_packing(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(1, 21, int(rng.integers(1, 8)))
    best = fewest_by_trial(sizes.tolist(), 20)
    bin_of, _ = packing.best_fit(sizes, 20)
    assert -(-sizes.sum() // 20) <= packing.fewest(sizes, 20) <= best <= bin_of.max() + 1


def test_bound_beats_the_sum():
    assert packing.fewest(np.full(9, 11), 20) == 9
    assert packing.fewest(np.array([7, 7, 7, 7, 7]), 20) == 3


def test_encoder_equals_the_tokenizer():
    import pyarrow as pa

    texts = ["The cat's HAT, it'LL do!!", "É è́ ñandú... 42a", "a\x1cb c\x85d", "<|ENDOFTEXT|> x <|endoftext|>", "q \x01 r",
             None, "", "  \n", "ΑΣ ΣΑΣ. İx", "the,the the;", "x" * 3000]
    plain = Tokenizer.from_str(tokens.tokenizer_json())
    encoder = tokens.TextEncoder(tokens.tokenizer_json())
    for group in (texts, texts[::-1], [None], []):
        ids, lengths = encoder.encode(pa.array(group, pa.string()), 7)
        want = [[*plain.encode(t or "", add_special_tokens=False).ids, 7] for t in group]
        assert lengths.tolist() == list(map(len, want))
        assert ids.tolist() == [i for w in want for i in w]


def test_pieces_and_sequences(spark):
    rng = np.random.default_rng(4)
    vocabulary = "the of cat hat running, zebra! éa".split()
    texts = [" ".join(rng.choice(vocabulary, int(n))) for n in rng.integers(0, 60, 300)] + [None, "", "cat " * 500]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("offset", F.lit("clash"))
    got = packing.pack(df, capacity=64, part_rows=80).toPandas().sort_values(["sequence_id", "offset"])
    ends = (got["offset"] + got["length"]).to_numpy()
    first = got["sequence_id"].diff().to_numpy() != 0
    assert (got["offset"].to_numpy()[first] == 0).all() and (got["offset"].to_numpy()[1:][~first[1:]] == ends[:-1][~first[1:]]).all()
    assert ends.max() <= 64
    plain = Tokenizer.from_str(tokens.tokenizer_json())
    by_doc = {k: g.sort_values("piece") for k, g in got.groupby("doc_id")}
    for k, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        cut = [ids[a : a + 64] for a in range(0, len(ids), 64)]
        rows = by_doc[k]
        assert rows["length"].tolist() == list(map(len, cut)) and rows["start"].tolist() == list(range(0, len(ids), 64))
        assert rows["ids_crc32"].tolist() == [zlib.crc32(np.array(c, "<u4").tobytes()) for c in cut]
    together, _ = packing.best_fit(got["length"].to_numpy(), 64)
    assert got["sequence_id"].nunique() <= together.max() + 1 + 5  # dealt into five parts
    assert packing.pack(df.limit(0)).count() == 0
