"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

A fingerprint holds, for each of 64 bits, whether most word shingles of the
text have that bit set in their hash.  Two fingerprints within ``radius`` bits
agree in at least two of ``radius + 2`` bit groups, so fingerprints are dealt
into buckets by every pair of groups and compared only there.

Comparison is bit-sliced: differences are held as 64 vertical bit planes, one
machine word for 64 pairs, and added up by carry-save counters made of AND and
XOR; words in which every pair has exceeded the radius are dropped early.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solweave.llm.working import stored
from solweave.operators.components import moved_nodes

SEED = 42
#: Buckets above this size are searched outward from one member at a time.
LARGE_BUCKET = 128
PAIRS_AT_ONCE = 1 << 17


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The unsigned SimHash of a text; 0 for a text without words (or null).
    Words are split at ASCII white space after lower-casing A-Z; repeated
    shingles count each time; a text shorter than a shingle is one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    after = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts, ends = [0, *after.tolist()], (after - 1).tolist()
    last = ends[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, last)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.int32) * 2 > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` with the fingerprint as a signed long."""

    def run(batches):
        for batch in batches:
            values = [fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))], ["doc_id", "fingerprint"]
            )

    kept = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return kept.mapInArrow(run, "doc_id long, fingerprint long")


def near_duplicates(docs: DataFrame, shingle_words: int, radius: int,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document, where
    ``component_id`` is the smallest ``doc_id`` reachable over links between
    fingerprints that differ in at most ``radius`` bits.

    Texts without words share fingerprint 0 and so one component.  An empty
    table gives an empty result.  Documents with equal fingerprints are
    compared once, whatever their number.
    """
    prints = stored(fingerprints(docs, shingle_words, doc_id, text), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    joined = moved_nodes(links(nodes, radius))
    roots = nodes.join(joined, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(roots, "fingerprint").select("doc_id", "fingerprint", "component_id")


def links(nodes: DataFrame, radius: int) -> DataFrame:
    """``(src, dst)``: links that join all nodes (columns ``fingerprint`` and
    ``node``) within ``radius`` bits; chains stand for groups, so a bucket of
    n members gives fewer than n links."""
    groups = np.array_split(np.arange(64), radius + 2)
    masks = [sum(1 << int(b) for b in g) for g in groups]
    signed = [int(np.array(a | b, np.uint64).view(np.int64)) for a, b in combinations(masks, 2)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(m)) for i, m in enumerate(signed)])
    dealt = nodes.select(F.explode(keys).alias("bucket"), "fingerprint", "node")
    # A bucket with one member has nothing to compare.
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(
        lambda batches: _compare_buckets(batches, radius), "src long, dst long")


def _compare_buckets(batches, radius):
    rest = None
    for pdf in batches:
        pdf = pdf if rest is None else pd.concat([rest, pdf], ignore_index=True)
        cut = int(np.searchsorted(pdf["bucket"].to_numpy(), pdf["bucket"].iloc[-1]))
        rest = pdf.iloc[cut:]
        yield _bucket_links(pdf.iloc[:cut], radius)
    if rest is not None:
        yield _bucket_links(rest, radius)


def _bucket_links(pdf: pd.DataFrame, radius: int) -> pd.DataFrame:
    bucket, node = pdf["bucket"].to_numpy(), pdf["node"].to_numpy()
    prints = pdf["fingerprint"].to_numpy().view(np.uint64)
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else np.zeros(0, int)
    sizes = np.diff(np.r_[starts, len(bucket)])
    found = [(np.zeros(0, int), np.zeros(0, int))]
    for first, size in zip(starts[sizes > LARGE_BUCKET], sizes[sizes > LARGE_BUCKET]):
        a, b = search_outward(prints[first : first + size], radius)
        found.append((a + first, b + first))
    left = np.repeat(np.where(sizes > LARGE_BUCKET, 0, starts + sizes), sizes)  # end of each row's bucket
    at = np.flatnonzero(left > np.arange(len(left)) + 1)
    step = 1
    while len(at):
        for part in np.array_split(at, -(-len(at) // PAIRS_AT_ONCE)):
            close = within(prints[part] ^ prints[part + step], radius)
            found.append((part[close], part[close] + step))
        step += 1
        at = at[at + step < left[at]]
    a, b = (np.concatenate(x) for x in zip(*found))
    a, b = spanning_links(a, b, len(node))
    return pd.DataFrame({"src": node[a], "dst": node[b]})


def spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from every touched item to the smallest it is joined with."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        if (label[a] == least).all() and (label[b] == least).all():
            break
        for side in (label[a], label[b], a, b):
            np.minimum.at(label, side, least)
        label = label[label]
    moved = np.flatnonzero(label != np.arange(n))
    return moved, label[moved]


def planes(values: np.ndarray) -> np.ndarray:
    """64 bit planes of unsigned 64-bit values, 64 values to a word.  Padding
    has all bits set."""
    padded = np.full(-(-len(values) // 64) * 64, ~np.uint64(0))
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(np.ascontiguousarray(bits.T), axis=1).view(np.uint64)


def count_close(difference, n_words: int, radius: int) -> np.ndarray:
    """Packed flags of the lanes with at most ``radius`` bits set over all 64
    planes.  ``difference(k, alive)`` gives plane k for the words in
    ``alive``, along its last axis."""
    alive, close, digits = np.arange(n_words), None, radius.bit_length()
    count = over = None
    for k in range(64):
        carry = difference(k, alive)
        if count is None:
            count, over = [np.zeros_like(carry) for _ in range(digits)], np.zeros_like(carry)
            close = np.zeros((*carry.shape[:-1], n_words), np.uint64)
        for d in range(digits):
            count[d], carry = count[d] ^ carry, count[d] & carry
        over |= carry
        if k % 16 == 15:
            above, equal = over, ~over
            for d in reversed(range(digits)):
                if radius >> d & 1:
                    equal = equal & count[d]
                else:
                    above, equal = above | (equal & count[d]), equal & ~count[d]
            over = above  # beyond the radius once, beyond it for good
            keep = np.atleast_2d(~over).any(axis=0)
            if not keep.all():
                alive, over = alive[keep], over[..., keep]
                count = [c[..., keep] for c in count]
    close[..., alive] = ~over
    return close


def within(difference: np.ndarray, radius: int) -> np.ndarray:
    """Which values have at most ``radius`` bits set."""
    by_bit = planes(difference)
    close = count_close(lambda k, alive: by_bit[k][alive], by_bit.shape[1], radius)
    return np.unpackbits(close.view(np.uint8))[: len(difference)].astype(bool)


def search_outward(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join a large bucket: members found close to a searched one
    leave the pool and are searched in turn, so a dense bucket ends after few
    searches instead of comparing all pairs."""
    pool, frontier, found = np.arange(1, len(prints)), np.array([0]), []
    while len(pool):
        if not len(frontier):
            frontier, pool = pool[:1], pool[1:]
            continue
        now, frontier = frontier[:32], frontier[32:]
        by_bit = planes(prints[pool])
        bits = (prints[now][:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
        # Planes follow the bytes in memory: lowest byte first, highest bit first within it.
        order = [8 * (k // 8) + 7 - k % 8 for k in range(64)]
        flip = np.where(bits[:, order] == 1, ~np.uint64(0), np.uint64(0))
        close = count_close(lambda k, alive: by_bit[k][alive][None, :] ^ flip[:, k, None], by_bit.shape[1], radius)
        hit = np.unpackbits(close.view(np.uint8), axis=1)[:, : len(pool)].astype(bool)
        reached = hit.any(axis=0)
        found.append((now[hit.argmax(axis=0)[reached]], pool[reached]))
        frontier, pool = np.r_[frontier, pool[reached]], pool[~reached]
    if not found:
        return np.zeros(0, int), np.zeros(0, int)
    return tuple(np.concatenate(x) for x in zip(*found))
