"""Benchmark passages inside documents, by a prefix-filtered containment join.

A benchmark item is cut into windows of ``window`` consecutive words; an item
with fewer words is one window.  A window is contained in a document only if
all its words are, so its rarest word is a sufficient prefix: documents are
scanned for rarest words alone, and only where one stands is a window compared,
at the single position its offset allows and if the document is long enough.

Benchmarks are small beside a corpus, but no size is taken for granted: items
are dealt into blocks of bounded size, and one pass over the documents is made
for each block, so a large benchmark costs passes, not memory.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solweave.llm.spans import merged
from solweave.llm.working import stored, with_row_keys

#: Bytes of benchmark text that one pass over the documents holds in memory.
BLOCK_BYTES = 16_000_000

#: Lower-cases A-Z and turns ASCII characters that are no letters or digits into blanks.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of non-ASCII characters, with A-Z
    in lower case.  Null has none."""
    return (text or "").encode().translate(_WORDS).split()


#: The words of a window, the offset of the rarest, and its items as positions in
#: the list of item ids.  A plain tuple, which executors can read without this package.
Window = tuple[tuple[bytes, ...], int, tuple[int, ...]]


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(doc_id, n_words, spans, item_ids)`` for every document.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``.  ``spans`` are the ``[start, end)`` word ranges covered by
    occurring windows, merged and ascending; ``item_ids`` (strings, sorted,
    distinct) are the items with an occurring window.  Items without an id or
    without words match nothing; documents are kept whatever they hold.
    """
    items = items.where("item_id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-size // block_bytes) or 1
    passes = []
    if n_blocks > 1:  # passes are put together by a key of the row's own, as ids may be missing or repeated
        rows = with_row_keys(docs.select("doc_id", "text"))
        docs = rows.select(F.col("row_key").alias("doc_id"), "text")
    for k in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == k)
        texts = block.select(F.col("item_id").cast("string"), "text").collect()  # at most about block_bytes
        found = _scan(docs, *_windows(docs, [tuple(r) for r in texts], window))
        passes.append(found if n_blocks == 1 else stored(found, "contamination"))
    if n_blocks == 1:
        return passes[0]
    every = passes[0]
    for more in passes[1:]:
        every = every.unionByName(more)
    merged_rows = every.groupBy("doc_id").applyInPandas(_merge_passes, _SCHEMA).withColumnRenamed("doc_id", "row_key")
    return rows.select("row_key", F.col("doc_id").cast("long").alias("doc_id")).join(merged_rows, "row_key").drop("row_key")


def hit_words() -> F.Column:
    """Number of words inside ``spans``."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


_SCHEMA = "doc_id long, n_words long, spans array<struct<start:long,end:long>>, item_ids array<string>"


def _windows(docs: DataFrame, items: list[tuple[str, str]], window: int) -> tuple[dict, list[str]]:
    """Windows by their rarest word, with rarity counted over all documents."""
    ids = sorted({i for i, _ in items})
    at = {item: k for k, item in enumerate(ids)}
    holders: dict[tuple, set[int]] = defaultdict(set)
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - window + 1) if w else 0):
            holders[tuple(w[k : k + window])].add(at[item])
    counts = _frequency(docs, {w for key in holders for w in key}) if holders else {}
    by_word: dict[bytes, list[Window]] = defaultdict(list)
    for key, held in holders.items():
        offset = min(range(len(key)), key=lambda k: (counts.get(key[k], 0), key[k]))
        by_word[key[offset]].append((key, offset, tuple(sorted(held))))
    return dict(by_word), ids


def _frequency(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each word of the benchmark stands in the documents."""

    def run(batches):
        total: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total.update(filter(vocabulary.__contains__, words(text)))
        yield pa.RecordBatch.from_pydict({"word": pa.array(total, pa.binary()), "n": pa.array(total.values(), pa.int64())})

    counted = docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counted.collect()}  # at most the block's vocabulary


def _scan(docs: DataFrame, by_word: dict[bytes, list[Window]], ids: list[str]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((by_word, ids))

    def run(batches):
        by_word, ids = shared.value
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                n, spans, held = occurrences(words(text), by_word)
                out.append({"doc_id": doc_id, "n_words": n, "spans": spans, "item_ids": [ids[k] for k in held]})
            yield pa.RecordBatch.from_pylist(out, _ARROW)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, _SCHEMA)


_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("item_ids", pa.list_(pa.string())),
])


def occurrences(doc: list[bytes], by_word: dict[bytes, list[Window]]) -> tuple[int, list[dict], list[int]]:
    """Number of words, merged spans of occurring windows, and their items."""
    spans, held = [], set()
    for place in [k for k, w in enumerate(doc) if w in by_word]:
        for wanted, offset, items in by_word[doc[place]]:
            start = place - offset
            end = start + len(wanted)
            if start >= 0 and end <= len(doc) and tuple(doc[start:end]) == wanted:
                spans.append((start, end))
                held.update(items)
    return len(doc), merged(spans), sorted(held)


def _merge_passes(rows: pd.DataFrame) -> pd.DataFrame:
    """One document's rows, one from each pass and copy of the row."""
    spans = merged([(s["start"], s["end"]) for found in rows["spans"] for s in found])
    held = sorted(set(np.concatenate([list(x) for x in rows["item_ids"]] or [[]]).tolist()))
    return pd.DataFrame({"doc_id": rows["doc_id"][:1], "n_words": rows["n_words"].max(), "spans": [spans], "item_ids": [held]})
