"""Removing long passages that occur more than once, by suffix sorting.

Texts are byte strings; every byte covered by a string of ``length`` bytes that
also starts somewhere else is marked.  Sorting every suffix of a corpus is out
of reach, and needless: two equal strings also agree in where the smallest
hash among their 64-byte substrings stands.  Each text is therefore cut into
segments, one for each such anchor, that together hold every string of
``length`` bytes.  Segments whose anchor occurs once are done.  Those that
share an anchor meet in one task, where their suffixes are sorted:

* prefix polynomial hashes of the segments give the hash of any substring in
  one subtraction, and a binary search over them the common extension of two
  suffixes, so each comparison of the mergesort takes logarithmic time;
* after sorting, a repeated string lies next to its double;
* what the hashes call equal is compared byte by byte before it counts.

Only strings at the same distance from the same anchor can be equal, so the
sort runs within these small classes, over all of them at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solweave.llm.spans import merged
from solweave.llm.working import stored

ANCHOR_BYTES = 64
#: Suffixes sorted at a time, unless one anchor has more.
SORT_ROWS = 300_000

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(17).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Hashed:
    """Prefix polynomial hashes of a byte string, modulo 2**64."""

    _powers = _inverse = np.ones(1, np.uint64)

    def __init__(self, raw: np.ndarray):
        self.raw = raw
        if len(Hashed._powers) <= len(raw):
            n = len(raw) * 5 // 4 + 1
            for name, base in (("_powers", _MULTIPLIER), ("_inverse", pow(_MULTIPLIER, -1, 2**64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(Hashed, name, np.multiply.accumulate(steps))
        self.prefix = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[raw] * Hashed._powers[: len(raw)], out=self.prefix[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the substrings ``[start, end)``."""
        return (self.prefix[end] - self.prefix[start]) * Hashed._inverse[start]

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return self.of(a, a + length) == self.of(b, b + length)

    def compare(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """-1, 0 or 1 as the ``length`` bytes at ``a`` go before, equal or go
        after those at ``b``: a binary search over the hashes finds how far
        they agree, and the next byte decides."""
        sign = np.zeros(len(a), np.int8)
        differ = np.flatnonzero(~self.equal(a, b, length))
        a, b = a[differ], b[differ]
        agree, upto = np.zeros(len(a), np.int64), np.full(len(a), length)
        for _ in range(length.bit_length()):
            middle = (agree + upto) // 2
            equal = self.equal(a, b, middle)
            agree, upto = np.where(equal, middle, agree), np.where(equal, upto, middle)
        sign[differ] = np.where(self.raw[a + agree] < self.raw[b + agree], -1, 1)
        return sign


def _scrambled(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _least_of_each_run(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values: running minima of
    blocks from the left and from the right, joined."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    from_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_right[:n], from_left[width - 1 : width - 1 + n])


def segments(raw: bytes, length: int) -> tuple[np.ndarray, ...]:
    """``(anchor, content, again, start, size)`` of a text's segments: hashes
    of the anchor and of the whole segment, whether the anchor stands in it
    more than once, and where it lies.  Each string of ``length`` bytes lies
    in exactly one segment, and equal strings in segments with equal anchors.
    Texts shorter than ``length`` have none."""
    if len(raw) < length:
        return *(np.zeros(0, np.uint64),) * 2, np.zeros(0, bool), *(np.zeros(0, np.int64),) * 2
    anchor_bytes = min(ANCHOR_BYTES, length)
    width = length - anchor_bytes + 1
    text = Hashed(np.frombuffer(raw, np.uint8))
    at = np.arange(len(raw) - anchor_bytes + 1)
    hashes = _scrambled(text.of(at, at + anchor_bytes))
    least = _least_of_each_run(hashes, width)
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    end = np.r_[first[1:] - 1, len(least) - 1] + length
    # A place is an anchor if it is the least of some run, that is, of the run with the greatest least.
    greatest = ~_least_of_each_run(~np.pad(least, width - 1), width)
    anchors = hashes[hashes == greatest]
    again = np.isin(least[first], anchors[1:][anchors[1:] == anchors[:-1]])
    return least[first], _scrambled(text.of(first, end)), again, first, end - first


def repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``(doc_id, spans)`` for documents with bytes to remove: ascending,
    separate ``[start, end)`` byte ranges of the UTF-8 text.

    ``docs`` has ``doc_id`` (unique) and ``text``; null counts as empty.
    """
    parts = stored(_segments(docs, length), "segments")
    anchor = Window.partitionBy("anchor")
    shared = parts.groupBy("anchor", "content", "size").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "start")).alias("sample"), F.max("again").alias("again")).select(
        "*", F.sum("copies").over(anchor).alias("n"), F.count("*").over(anchor).alias("kinds"),
        F.max("again").over(anchor).alias("_again")).where("n > 1 or _again")
    shared = stored(shared, "segment_kinds")
    # A segment that stands alone with its anchor but occurs twice is repeated as a whole.
    whole = shared.where("kinds = 1 and copies > 1").select(
        "anchor", "content", "size", F.expr("array(struct(0L as start, size as end))").alias("spans"))
    wanted = shared.where("kinds > 1 or copies = 1").groupBy("sample.doc_id").agg(F.collect_list(
        F.struct("anchor", "content", "size", "copies", F.col("sample.start").alias("start"))).alias("wanted"))
    # An outer join keeps this shuffle of the texts the same as that of without_repeats, so Spark does it once.
    texts = _texts(docs).join(wanted.hint("shuffle_hash"), "doc_id", "left").select(
        "doc_id", F.when(F.col("wanted").isNotNull(), F.col("text")).alias("text"), "wanted").mapInArrow(
        _cut_segments, "anchor long, content long, size long, copies long, raw binary")
    sorted_out = texts.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(
        lambda batches: _sort_anchors(batches, length),
        "anchor long, content long, size long, spans array<struct<start:long,end:long>>")
    found = whole.unionByName(sorted_out)
    spans = parts.join(found, ["anchor", "content", "size"]).select("doc_id", F.transform("spans", lambda s: F.struct(
        (s["start"] + F.col("start")).alias("start"), (s["end"] + F.col("start")).alias("end"))).alias("spans"))
    together = spans.groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    return together.mapInArrow(_merge_spans, "doc_id long, spans array<struct<start:long,end:long>>")


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _merge_spans(batches):
    for batch in batches:
        found = [merged([(s["start"], s["end"]) for s in spans]) for spans in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, _SPANS)], ["doc_id", "spans"])


def without_repeats(docs: DataFrame, length: int = 400, words: int = 0) -> DataFrame:
    """``(doc_id, kept, n_bytes, spans)`` for every document: the bytes that
    remain, the size before, and what was removed.  Null counts as empty.

    With ``words``, only passages go: spans that :func:`passages` keeps."""

    def run(batches):
        for batch in batches:
            raw = [(t or "").encode() for t in batch.column(1).to_pylist()]
            found = [s or [] for s in batch.column(2).to_pylist()]
            if words:
                found = [passages(text, spans, words) for text, spans in zip(raw, found)]
            kept = []
            for text, spans in zip(raw, found):
                bounds = [0, *(x for s in spans for x in (s["start"], s["end"])), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(kept, pa.binary()), pa.array(list(map(len, raw)), pa.int64()), pa.array(found, _SPANS),
            ], ["doc_id", "kept", "n_bytes", "spans"])

    found = repeats(docs, length).hint("shuffle_hash")
    return _texts(docs).join(found, "doc_id", "left").mapInArrow(
        run, "doc_id long, kept binary, n_bytes long, spans array<struct<start:long,end:long>>")


def passages(raw: bytes, spans: list[dict], words: int) -> list[dict]:
    """The ``spans`` of UTF-8 text that hold at least so many words, without
    the parts of characters at their edges.  As some scripts have no blanks
    between words, eight bytes for each word are enough too."""
    found = []
    for span in spans:
        start, end = span["start"], span["end"]
        while start < end and raw[start] & 0xC0 == 0x80:
            start += 1
        while end < len(raw) and end > start and raw[end] & 0xC0 == 0x80:
            end -= 1
        if span["end"] - span["start"] >= 8 * words or len(raw[start:end].split()) >= words:
            found.append({"start": start, "end": end})
    return found


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")


def _segments(docs: DataFrame, length: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            found = [segments((t or "").encode(), length) for t in batch.column(1).to_pylist()]
            counts = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            anchor, content, again, start, size = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(counts), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                pa.array(again), pa.array(start), pa.array(size)], ["doc_id", "anchor", "content", "again", "start", "size"])

    return _texts(docs).mapInArrow(
        run, "doc_id long, anchor long, content long, again boolean, start long, size long")


def _cut_segments(batches):
    for batch in batches:
        rows = []
        for text, wanted in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            raw = (text or "").encode()
            for w in wanted or []:
                start = w.pop("start")
                rows.append(w | {"raw": raw[start : start + w["size"]]})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            *((n, pa.int64()) for n in ("anchor", "content", "size", "copies")), ("raw", pa.binary())]))


def _sort_anchors(batches, length):
    """Whole anchors at a time, as many as are sorted together."""
    waiting: list[pd.DataFrame] = []
    for pdf in batches:
        if waiting and pdf["anchor"].iloc[-1] == waiting[0]["anchor"].iloc[0]:
            waiting.append(pdf)
            continue
        pdf = pd.concat([*waiting, pdf], ignore_index=True)
        anchor, strings = pdf["anchor"].to_numpy(), (pdf["size"] - length + 1).to_numpy()
        first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        portion = (np.cumsum(strings) - strings)[first] // SORT_ROWS
        cuts = first[np.flatnonzero(np.r_[True, portion[1:] != portion[:-1]])].tolist()
        for start, end in zip(cuts, [*cuts[1:], first[-1]]):
            if start < end:
                yield repeated_spans(pdf.iloc[start:end], length)
        waiting = [pdf.iloc[first[-1] :].copy()]
    if waiting:
        yield repeated_spans(pd.concat(waiting, ignore_index=True), length)


def repeated_spans(kinds: pd.DataFrame, length: int) -> pd.DataFrame:
    """For each distinct segment, what is covered by strings of ``length``
    bytes that occur again in it or in another with its anchor."""
    out = kinds[["anchor", "content", "size"]].copy()
    if not len(kinds):
        return out.assign(spans=[])
    size = kinds["size"].to_numpy()
    raw = b"".join(kinds["raw"])
    base = np.cumsum(size) - size
    text = Hashed(np.frombuffer(raw, np.uint8))
    # Every start of a string, and its class: the anchor, and the distance to where that stands next.
    strings = size - length + 1
    segment = np.repeat(np.arange(len(size), dtype=np.int32), strings)
    start = (np.arange(len(segment)) + np.repeat(base - (np.cumsum(strings) - strings), strings)).astype(np.int32)
    places = _anchor_places(text, kinds["anchor"].to_numpy().view(np.uint64), base, length)
    distance = places[np.searchsorted(places, start)] - start
    anchor = np.cumsum(np.r_[0, np.diff(kinds["anchor"].to_numpy()) != 0], dtype=np.int32)[segment]
    order = np.lexsort((distance, anchor))
    new = np.r_[True, (np.diff(distance[order]) != 0) | (np.diff(anchor[order]) != 0), True]
    del segment, distance, anchor
    repeated = np.zeros(len(raw) + 1, bool)
    first = np.flatnonzero(new)
    cuts = first[np.r_[True, np.diff(first // SORT_ROWS) != 0]].tolist()
    for low, high in zip(cuts, [*cuts[1:], len(order)]):  # whole classes, about SORT_ROWS at a time
        if low == high:
            continue
        suffixes = sort_suffixes(text, start[order[low:high]].astype(np.int64), np.flatnonzero(new[low:high]), length)
        equal = ~new[low + 1 : high]
        equal[equal] = text.equal(suffixes[:-1][equal], suffixes[1:][equal], length)
        pairs = np.flatnonzero(equal)
        pairs = pairs[_same_bytes(raw, suffixes[pairs], suffixes[pairs + 1], length)]
        repeated[suffixes[pairs]] = repeated[suffixes[pairs + 1]] = True
    for b, n, copies in zip(base, strings, kinds["copies"]):
        if copies > 1:
            repeated[b : b + n] = True
    spans = []
    for b, n in zip(base, strings):
        own = np.diff(np.r_[False, repeated[b : b + n], False].astype(np.int8))
        spans.append([{"start": int(s), "end": int(e) + length - 1} for s, e in zip(np.flatnonzero(own == 1), np.flatnonzero(own == -1))])
    return out.assign(spans=spans)


def _anchor_places(text: Hashed, anchors: np.ndarray, base: np.ndarray, length: int) -> np.ndarray:
    """Where segments (from ``base`` on) hold their anchors, in bounded steps."""
    width, found = min(ANCHOR_BYTES, length), []
    for low in range(0, len(text.raw) - width + 1, SORT_ROWS):
        at = np.arange(low, min(low + SORT_ROWS, len(text.raw) - width + 1))
        own = anchors[np.searchsorted(base, at, "right") - 1]
        found.append(at[_scrambled(text.of(at, at + width)) == own])
    return np.concatenate(found).astype(np.int32)


def sort_suffixes(text: Hashed, suffixes: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """``suffixes`` (starts in the text) sorted by their first ``length``
    bytes within each class; classes begin at the places ``first``.

    A mergesort from the bottom up: in each turn, every suffix finds by binary
    search how many of the neighbouring run go before it.
    """
    sizes = np.diff(np.r_[first, len(suffixes)])
    begin, size = np.repeat(first, sizes), np.repeat(sizes, sizes)
    suffixes, width = suffixes.copy(), 1
    while width < sizes.max(initial=0):
        moving = np.flatnonzero(size > width)
        own, begins, place = suffixes[moving], begin[moving], moving - begin[moving]
        run = place // width
        other = run ^ 1
        low = np.minimum(other * width, size[moving])
        high = np.minimum(low + width, size[moving])
        left = low.copy()
        searching = np.flatnonzero(left < high)
        while len(searching):
            middle = (left[searching] + high[searching]) // 2
            sign = text.compare(suffixes[begins[searching] + middle], own[searching], length)
            before = (sign < 0) | (sign == 0) & (other < run)[searching]
            left[searching[before]] = middle[before] + 1
            high[searching[~before]] = middle[~before]
            searching = searching[left[searching] < high[searching]]
        suffixes[begins + np.minimum(run, other) * width + place - run * width + left - low] = own
        width *= 2
    return suffixes


def _same_bytes(raw: bytes, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether the strings at ``a`` and ``b`` are truly equal.  Neighbouring
    pairs at the same distance are compared as one long string first."""
    same = np.ones(len(a), bool)
    order = np.lexsort((a, b - a))
    x, shift = a[order], (b - a)[order]
    cut = np.flatnonzero((np.diff(shift) != 0) | (np.diff(x) > length)) + 1
    for i, j in zip(np.r_[0, cut].tolist(), np.r_[cut, len(x)].tolist()):
        if i < j:
            start, end, by = int(x[i]), int(x[j - 1]) + length, int(shift[i])
            if raw[start:end] != raw[start + by : end + by]:
                same[order[i:j]] = [raw[s : s + length] == raw[s + by : s + by + length] for s in x[i:j].tolist()]
    return same
