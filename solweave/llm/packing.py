"""Packing documents into sequences of bounded length, with certified counts.

Texts become token ids with an end id; only documents longer than a sequence
are cut.  Pieces are dealt evenly into partitions and packed there by best-fit
decreasing.  Dual feasible functions give a lower bound on the sequences that
a partition's pieces need: a partition that meets its bound is done for good.
The others put the pieces of their loosely filled sequences into a common pool, which
is dealt and packed again, as long as that saves sequences.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solweave.llm.tokens import encoder_of, few_at_a_time, shared_encoder
from solweave.llm.working import stored

#: Pieces packed in one task.
PART_ROWS = 50_000
#: Sequences filled less than this share can go back to the pool.
LOOSE = 0.97
ROUNDS = 4

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PACKED = _PIECES + ", sequence_id long, offset long, open boolean"


def pack(docs: DataFrame, capacity: int = 2048, end_id: int = 0, tokenizer: str | None = None,
         part_rows: int = PART_ROWS) -> DataFrame:
    """One row for each piece of each document: ``doc_id``, ``piece`` (from
    0), ``start`` (ids of the document before it), ``length``, ``ids_crc32``,
    the ``sequence_id`` it lies in and its ``offset`` there.

    Null and empty texts hold the end id alone.  Rows with repeated ids are
    packed each on its own.  ``docs`` needs ``doc_id`` and ``text``.
    """
    pieces = stored(cut(docs, capacity, end_id, tokenizer), "pieces")
    packed = stored(_deal(pieces, capacity, part_rows, 0), "packed")
    done = packed.where("not open")
    for k in range(1, ROUNDS):
        pool = packed.where("open")
        again = stored(_deal(pool.select(*pieces.columns), capacity, part_rows, k), "packed")
        count = F.count_distinct("sequence_id")
        if again.agg(count).first()[0] >= pool.agg(count).first()[0]:
            break
        packed, done = again, done.unionByName(again.where("not open"))
    return done.unionByName(packed.where("open")).drop("open")


def cut(docs: DataFrame, capacity: int, end_id: int, tokenizer: str | None = None) -> DataFrame:
    """The pieces of every document, measured and check-summed."""
    shared = shared_encoder(docs.sparkSession, tokenizer)

    def run(batches):
        encoder = encoder_of(shared)
        for batch in few_at_a_time(batches):
            ids, lengths = encoder.encode(batch.column(1), end_id)
            counts = -(-lengths // capacity)
            piece = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            start = piece * capacity
            size = np.minimum(capacity, np.repeat(lengths, counts) - start)
            raw, at = memoryview(ids.astype("<u4").view(np.uint8)), (4 * np.r_[0, np.cumsum(size)]).tolist()
            crc = [zlib.crc32(raw[a:b]) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(len(counts)), counts))),
                pa.array(piece.astype(np.int32)), pa.array(start), pa.array(size), pa.array(crc, pa.int64()),
            ], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, _PIECES)


def _deal(pieces: DataFrame, capacity: int, part_rows: int, turn: int) -> DataFrame:
    parts = -(-pieces.count() // part_rows) or 1
    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(turn)), F.lit(parts))

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows["length"].to_numpy()
        bin_of, offset = best_fit(sizes, capacity)
        # What may still improve: the loosely filled sequences of a partition above its bound.
        filled = np.bincount(bin_of, sizes)
        above = len(filled) > fewest(sizes, capacity)
        first = (turn << 56) + (int(key[0]) << 24)  # a part has fewer than 2**24 rows
        return rows.drop(columns="part").assign(
            sequence_id=first + bin_of, offset=offset, open=(filled[bin_of] < LOOSE * capacity) & above)

    return pieces.withColumn("part", part).groupBy("part").applyInPandas(run, _PACKED)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: largest first, each into the fullest bin
    that has room.  A bit set of the free sizes finds that bin in one step."""
    bin_of, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    free_sizes, n_bins = 0, 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        fitting = free_sizes >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                free_sizes &= ~(1 << room)
        else:
            room, chosen, n_bins = capacity, n_bins, n_bins + 1
        bin_of[item], offset[item] = chosen, capacity - room
        if room > size:
            with_room[room - size].append(chosen)
            free_sizes |= 1 << (room - size)
    return bin_of, offset


def fewest(sizes: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can go below.

    Each dual feasible function rescales sizes so that what fits into one bin
    still sums to at most one; the sum over all items is then a bound.  Two
    families: sizes near the capacity count as full while sizes below a limit
    count as nothing; and sizes rounded down to multiples of 1/k.
    """
    count = np.bincount(sizes, minlength=capacity + 1).astype(np.int64)
    total = count * np.arange(capacity + 1)
    n_upto, sum_upto = np.cumsum(count), np.cumsum(total)
    limit = np.arange(capacity // 2 + 1)  # sizes below it count as nothing
    full = n_upto[-1] - n_upto[capacity - limit]
    below = np.where(limit > 0, sum_upto[limit - 1], 0)
    best = int(np.max(full - (below - sum_upto[capacity - limit]) // capacity))
    x = np.arange(capacity + 1)
    for k in range(1, 101):
        scaled = np.where((k + 1) * x % capacity == 0, x * k, (k + 1) * x // capacity * capacity)
        best = max(best, -(-int((scaled * count).sum()) // (k * capacity)))
    return best
