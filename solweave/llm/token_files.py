"""Token ids stored in grammar-compressed blocks.

Documents are laid out in ascending id order and cut into blocks.  In each
block, Re-Pair replaces frequent pairs of neighbouring ids by new symbols,
again and again, until no pair is frequent.  A block keeps:

* ``sequence``: what is left, as little-endian unsigned 16-bit numbers;
* ``rules``: for each new symbol the two symbols it stands for, the same way;
* ``rule_sizes``: how many ids each new symbol expands to, so that any range
  of ids is found and decoded without the rest (``ids_between``);
* ``doc_ids`` and ``doc_ends``: the documents, and where each ends.

Blocks are rows of a Parquet table, which every store that Spark reads can
hold and which Spark can read from any block on.
"""

from __future__ import annotations

import zlib
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solweave.llm.tokens import Slices, encoder_of, few_at_a_time, shared_encoder

#: Symbols of a block, ids and rules together.
SYMBOLS = 1 << 16
#: Ids of a block, unless one document has more.
BLOCK_IDS = 1 << 20
#: Pairs seen less often than this are not worth a rule.
LEAST_COUNT = 24
#: Turns that look only at the fullest bins of pairs; later ones count every pair.
HASHED_TURNS = 5
#: Pairs considered in a turn.
CANDIDATES = 4096
BIN_BITS = 17

_BLOCKS = ("part long, block long, n_ids long, doc_ids array<long>, doc_ends array<long>, "
           "n_terminals long, sequence binary, rules binary, rule_sizes array<long>")
_ARROW = pa.schema([
    ("part", pa.int64()), ("block", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_ends", pa.list_(pa.int64())), ("n_terminals", pa.int64()), ("sequence", pa.binary()),
    ("rules", pa.binary()), ("rule_sizes", pa.list_(pa.int64())),
])


def compress(ids: np.ndarray, n_terminals: int) -> tuple[np.ndarray, np.ndarray]:
    """``(sequence, rules)``: rule k stands for symbol ``n_terminals + k``.

    Each turn replaces many pairs at once.  No symbol is the left of one
    chosen pair and the right of another, so that their places never overlap;
    in runs of one symbol every second place counts.  Turns go on until no pair
    is frequent or all symbols are taken.  Tokenizers with more ids
    than a block has symbols are refused, since their ids would not fit."""
    if n_terminals > SYMBOLS:
        raise ValueError(f"ids up to {n_terminals - 1} do not fit into blocks of {SYMBOLS} symbols")
    sequence, rules = ids.astype(np.uint32), np.zeros((0, 2), np.uint32)
    for turn in count():
        room = SYMBOLS - n_terminals - len(rules)
        if len(sequence) <= LEAST_COUNT or room <= 0:
            break
        pairs, counts, at, place = _frequent_pairs(sequence, turn) if turn < HASHED_TURNS else _all_frequent_pairs(sequence)
        chosen = _apart(pairs, counts, room)
        if not len(chosen):
            if turn < HASHED_TURNS:
                continue
            break
        symbol = np.zeros(len(pairs), np.uint32)
        symbol[chosen] = np.arange(len(chosen)) + n_terminals + len(rules)
        new = symbol[place]
        at, new = at[new > 0], new[new > 0]
        first = np.r_[True, np.diff(at) != 1]
        second = (at - at[first][np.cumsum(first) - 1]) % 2 == 1
        at, new = at[~second], new[~second]
        sequence[at] = new
        keep = np.ones(len(sequence), bool)
        keep[at + 1] = False
        sequence = sequence[keep]
        rules = np.concatenate([rules, np.stack(np.divmod(pairs[chosen], SYMBOLS), axis=1)])
    return sequence.astype("<u2"), rules.astype("<u2")


def _frequent_pairs(sequence: np.ndarray, turn: int) -> tuple[np.ndarray, ...]:
    """``(pairs, counts, at, place)``: the pairs in the fullest of many hashed
    bins, one to a bin, with exact counts; and every place where one of them
    stands.  A pair that shares its bin with another has its own in the next
    turn, which hashes differently."""
    bins = _bins(sequence, turn)
    in_bin = np.bincount(bins, minlength=1 << BIN_BITS)
    full = np.flatnonzero(in_bin >= LEAST_COUNT)
    full = full[np.argsort(-in_bin[full], kind="stable")[:CANDIDATES]]
    slot_of = np.full(1 << BIN_BITS, -1, np.int16)
    slot_of[full] = np.arange(len(full))
    slots = slot_of[bins]
    at = np.flatnonzero(slots >= 0)
    place = slots[at]
    keys = sequence[at] * np.uint32(SYMBOLS) + sequence[at + 1]
    pairs = np.zeros(len(full), np.uint32)
    pairs[place] = keys
    own = pairs[place] == keys
    at, place = at[own], place[own]
    return pairs, np.bincount(place, minlength=len(full)), at, place


def _all_frequent_pairs(sequence: np.ndarray) -> tuple[np.ndarray, ...]:
    """As :func:`_frequent_pairs`, for every pair that is frequent.  Only
    those in full bins can be, so only these are sorted."""
    bins = _bins(sequence, 0)
    at = np.flatnonzero((np.bincount(bins, minlength=1 << BIN_BITS) >= LEAST_COUNT)[bins])
    pairs, place, counts = np.unique(
        sequence[at] * np.uint32(SYMBOLS) + sequence[at + 1], return_inverse=True, return_counts=True)
    often = counts[place] >= LEAST_COUNT
    return pairs, counts, at[often], place[often]


def _bins(sequence: np.ndarray, turn: int) -> np.ndarray:
    mixed = sequence[:-1] * np.uint32(0x9E3779B1 + 2 * turn) + sequence[1:] * np.uint32(0x85EBCA77)
    return mixed >> np.uint32(32 - BIN_BITS)


def _apart(pairs: np.ndarray, counts: np.ndarray, most: int) -> list[int]:
    """The most frequent pairs that can be replaced together."""
    order = np.argsort(-counts, kind="stable")[:most]
    left, right, chosen = set(), set(), []
    for k, pair, times in zip(order.tolist(), pairs[order].tolist(), counts[order].tolist()):
        a, b = divmod(pair, SYMBOLS)
        if times < LEAST_COUNT:
            break
        if a in right or b in left or a == b and (a in left or b in right):
            continue
        left.add(a)
        right.add(b)
        chosen.append(k)
    return chosen


def expansions(rules: np.ndarray, n_terminals: int) -> Slices:
    """The ids that each symbol stands for."""
    found = Slices()
    found.add(np.arange(n_terminals, dtype=np.uint32), np.ones(n_terminals, np.int64))
    done = 0
    while done < len(rules):  # as many rules at a time as stand on known symbols
        ready = int(np.argmax(np.r_[rules[done:].max(axis=1) >= n_terminals + done, True]))
        ids, sizes = found.take(rules[done : done + ready].ravel().astype(np.int64))
        found.add(ids, sizes.reshape(-1, 2).sum(axis=1))
        done += ready
    return found


def ids_between(block: dict, start: int, end: int) -> np.ndarray:
    """The ids ``[start, end)`` of a block, decoding only the symbols that
    hold them."""
    sequence = np.frombuffer(block["sequence"], "<u2").astype(np.int64)
    rules = np.frombuffer(block["rules"], "<u2").reshape(-1, 2)
    sizes = np.r_[np.ones(block["n_terminals"], np.int64), np.array(block["rule_sizes"], np.int64)]
    upto = np.r_[0, np.cumsum(sizes[sequence])]
    a, b = np.searchsorted(upto, start, "right") - 1, np.searchsorted(upto, end)
    ids, _ = expansions(rules, block["n_terminals"]).take(sequence[a:b])
    return ids[start - upto[a] : end - upto[a]]


def write_tokens(docs: DataFrame, path: str, end_id: int, tokenizer: str | None = None,
                 block_ids: int = BLOCK_IDS) -> None:
    """Encode whole texts (null as empty), append ``end_id`` to each and write
    them in ascending ``doc_id`` order to a new table at ``path``."""
    shared = shared_encoder(docs.sparkSession, tokenizer)

    def run(batches):
        encoder = encoder_of(shared)
        n_terminals = int(max(len(encoder.ends), end_id + 1))
        part, block = TaskContext.get().partitionId(), 0
        held: list[tuple[np.ndarray, np.ndarray, list]] = []

        def blocks(last):
            nonlocal held, block
            if not held:
                return
            ids, lengths = (np.concatenate([h[k] for h in held]) for k in (0, 1))
            doc_ids = [d for h in held for d in h[2]]
            ends = np.cumsum(lengths)
            while len(ends) and (last or ends[-1] >= block_ids):
                n = int(np.searchsorted(ends, block_ids)) + 1
                size = int(ends[:n][-1])
                sequence, rules = compress(ids[:size], n_terminals)
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "block": block, "n_ids": size, "doc_ids": doc_ids[:n], "doc_ends": ends[:n].tolist(),
                    "n_terminals": n_terminals, "sequence": sequence.tobytes(), "rules": rules.tobytes(),
                    "rule_sizes": expansions(rules, n_terminals).sizes_of()[n_terminals:].tolist()}], _ARROW)
                ids, lengths, doc_ids, ends, block = ids[size:], lengths[n:], doc_ids[n:], ends[n:] - size, block + 1
            held = [(ids, lengths, doc_ids)] if len(lengths) else []

        for batch in few_at_a_time(batches):
            ids, lengths = encoder.encode(batch.column(1), end_id)
            held.append((ids, lengths, batch.column(0).to_pylist()))
            yield from blocks(False)
        yield from blocks(True)

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id").mapInArrow(run, _BLOCKS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The blocks at ``path`` with ``start``, the number of ids before each.
    Totals are summed within each written part, then over the few parts."""
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    before = lambda w: F.coalesce(F.sum("n_ids").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select(
        "part", before(Window.orderBy("part")).alias("part_start"))
    within = blocks.select("part", "block", before(Window.partitionBy("part").orderBy("block")).alias("block_start"))
    starts = within.join(parts, "part").select("part", "block", (F.col("part_start") + F.col("block_start")).alias("start"))
    return blocks.join(starts, ["part", "block"])


def documents_in(blocks: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, decoded
    from its block.  The checksum is over little-endian 32-bit ids."""

    def run(batches):
        for batch in batches:
            for b in batch.to_pylist():
                ids = ids_between(b, 0, b["n_ids"]).astype("<u4")
                ends = b["doc_ends"]
                starts = [0, *ends[:-1]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(b["doc_ids"], pa.int64()), pa.array([b["start"] + s for s in starts], pa.int64()),
                    pa.array([e - s for s, e in zip(starts, ends)], pa.int64()),
                    pa.array([zlib.crc32(ids[s:e]) for s, e in zip(starts, ends)], pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
