"""Scoring texts with an n-gram language model as a weighted automaton.

The model backs off: contexts are states, n-grams seen in training are arcs,
and each state has a failure arc to the context without its first word.  A
context seen ``t`` times leaves the share ``b / (t + b)`` to the shorter one,
where ``b`` is a fixed weight in :data:`BACKOFF`; that share is the price of
its failure arc, and part of the probability of each arc.  So all weights
follow from counts, and every n-gram counts, however rare and however large the
corpus.

The automaton grows with the corpus and is never held in one place:

* documents are put together in chunks, and each chunk asks for the distinct
  n-grams that its documents walk over, and says how often training has them;
* n-grams are dealt by their hashes into parts of bounded size, where the
  counts of all chunks are added up and sent back;
* each chunk builds the part of the automaton that its documents touch, and
  walks it from left to right, many stretches of text side by side.

N-grams are told apart by 55 bits of their hashes.  Among ten billion, one in
three million shares its count with another.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solweave.llm.working import stored

#: What the shorter context weighs against the times a context of one, two, ... words was seen.
BACKOFF = (100.0, 20.0)
#: Bytes of text in a chunk, and for each part of the n-grams.
CHUNK_BYTES = 6_000_000
PART_BYTES = 8_000_000
#: About how many n-grams are sorted at a time.
SORTED_KEYS = 500_000
#: Tokens walked in one go.
STRETCH = 512
END = ""  # the token after each text; words are never empty

_KEY_BYTES = 7
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def score(docs: DataFrame, training: str, order: int = 3) -> DataFrame:
    """Score every document with a model of the documents that meet the SQL
    condition ``training``.

    Returns ``(doc_id, n_tokens, n_known, train_tokens, base_score, score)``
    for each row.  Tokens are words (white space between, A-Z in lower case)
    and one end; null counts as empty.  ``base_score`` is the add-one unigram
    log10 probability.  ``score`` is the model's; words never seen in training
    are one token to both.
    """
    chunks = stored(_chunks(docs, training).withColumn("chunk", F.monotonically_increasing_id()), "chunks")
    size = chunks.agg(F.sum("size")).first()[0] or 0
    asked = chunks.select("chunk", "docs").mapInArrow(
        lambda batches: _ask(batches, order, size // PART_BYTES + 1), "chunk long, part long, grams binary, counts binary")
    answers = stored(asked.groupBy("part").applyInArrow(
        _add_up, "chunk long, part long, counts binary, n long, words long, once long, twice long"), "ngrams")
    totals = tuple(x or 0 for x in answers.agg(*(F.sum(c) for c in ("n", "words", "once", "twice"))).first())
    return chunks.select("chunk", "docs").groupBy("chunk").cogroup(
        answers.select("chunk", "part", "counts").groupBy("chunk")).applyInArrow(
        lambda chunk, counts: _walk(chunk, counts, order, totals),
        "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


class Automaton:
    """The states and arcs that some texts touch.

    An n-gram's number stands for two things: the arc by which its last word
    leaves its other words, and the state that has read all its words.  The
    state that has read nothing is the last number, ``root``.

    ``labels[k]`` has the number of the n-gram of ``k + 1`` words that ends at
    each token (any number where the text is shorter), ``place`` the token's
    place in its text, and ``counts`` how often training has each n-gram.
    ``totals`` are the tokens and distinct words of training, and the words
    seen once and twice, which tell what to leave to unseen words.
    """

    def __init__(self, labels: np.ndarray, place: np.ndarray, counts: np.ndarray, totals: tuple[int, int, int, int]):
        n, words, once, twice = totals
        discount = once / (once + 2 * twice) if once and twice else 0.5
        self.labels, self.root = labels, len(counts)
        self.seen = np.r_[counts > 0, True]
        #: Words that each state has read.
        self.read = np.zeros(self.root + 1, np.int8)
        #: Where failure arcs and arcs lead, and what they cost.
        self.back, self.to = (np.full(self.root + 1, self.root, np.int32) for _ in range(2))
        self.price, self.weight = np.zeros(self.root + 1), np.zeros(self.root + 1)
        self.price[-1] = np.log10(max(discount * words, 1) / max(n, 1))  # a word that training lacks
        for k, own in enumerate(labels):
            ends = np.flatnonzero(place >= k)
            gram = own[ends]
            if k:
                shorter, context = labels[k - 1][ends], labels[k - 1][ends - 1]
                left = BACKOFF[min(k, len(BACKOFF)) - 1]
                self.back[gram] = shorter
                self.weight[gram] = (counts[gram] + left * self.weight[shorter]) / (counts[context] + left)
            else:
                self.weight[gram] = (counts[gram] - discount) / max(n, 1)
            if k + 1 < len(labels):
                left = BACKOFF[min(k + 1, len(BACKOFF)) - 1]
                self.read[gram], self.to[gram] = k + 1, gram
                self.price[gram] = np.log10(left / (counts[gram] + left))
            else:
                self.to[gram] = self.back[gram]
        arcs = self.seen[:-1]
        self.weight[:-1][arcs] = np.log10(self.weight[:-1][arcs])

    def walk(self, sizes: np.ndarray) -> np.ndarray:
        """The log10 probability of each text; ``sizes`` are their tokens.

        Long texts are walked in stretches.  As no state remembers more words
        than the longest context, a stretch that starts so many words early
        arrives in the right state."""
        stretches = -(-sizes // STRETCH)
        text = np.repeat(np.arange(len(sizes)), stretches)
        first = (np.cumsum(sizes) - sizes)[text]
        begin = first + STRETCH * (np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches))
        end = np.minimum(begin + STRETCH, first + sizes[text])
        start = np.maximum(begin - len(self.labels) + 1, first)
        longest = np.argsort(start - end, kind="stable")
        text, begin, end, start = text[longest], begin[longest], end[longest], start[longest]
        state, total = np.full(len(text), self.root, np.int32), np.zeros(len(text))
        for step in range(int((end - start).max(initial=0))):
            going = int(np.searchsorted(start - end, -step))
            token = start[:going] + step
            cost, state[:going] = self.follow(state[:going], token)
            total[:going] += np.where(token >= begin[:going], cost, 0)
        return np.bincount(text, total, len(sizes))

    def follow(self, state: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log10 probability of reading a token in each state, and the
        next states.  A state without an arc for it fails to a shorter one."""
        state, cost = state.copy(), np.zeros(len(state))
        arc = self.labels[self.read[state], token]
        failing = np.flatnonzero(~self.seen[arc])
        while len(failing):
            at = state[failing]
            cost[failing] += self.price[at]
            state[failing] = self.back[at]
            arc[failing] = np.where(at == self.root, self.root, self.labels[self.read[self.back[at]], token[failing]])
            failing = failing[~self.seen[arc[failing]]]
        return cost + self.weight[arc], self.to[arc]


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts in a row, and how many each text has."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
    words = lists.flatten()
    true = pc.not_equal(words, "")  # white space at either end gives empty ones
    upto = np.r_[0, np.cumsum(true.to_numpy(zero_copy_only=False))]
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    return words.filter(true), np.diff(upto[offsets])


def _chunks(docs: DataFrame, training: str) -> DataFrame:
    """Documents packed together, about ``CHUNK_BYTES`` of text in a row."""

    def run(batches):
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(2)), 0).to_numpy().astype(np.int64)
            chunk = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
            cuts = np.flatnonzero(np.r_[True, chunk[1:] != chunk[:-1], True]).tolist() if len(chunk) else []
            for start, end in zip(cuts, cuts[1:]):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(batch.slice(start, end - start))
                yield pa.RecordBatch.from_pydict({
                    "size": pa.array([int(sizes[start:end].sum())]), "docs": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    kept = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.expr(training), F.lit(False)).alias("trains"), "text")
    return kept.mapInArrow(run, "size long, docs binary")


def _ngrams(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For one word, two words and so on, the keys of the n-grams that end at
    each token; each token's place in its text; and the tokens of each text.
    Only keys of single words are odd."""
    words, sizes = _tokens(texts)
    words = words.dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in [*words.dictionary.to_pylist(), END]], np.uint64)
    token = hashes[np.insert(words.indices.to_numpy().astype(np.int64), np.cumsum(sizes), len(hashes) - 1)]
    sizes = sizes + 1
    place = np.arange(len(token)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    drop, odd = np.uint64(64 - 8 * _KEY_BYTES), np.uint64(1)
    gram, keys = token, [token >> drop | odd]
    for _ in range(1, order):
        gram = np.r_[token[:1], (gram[:-1] ^ gram[:-1] >> np.uint64(29)) * _MULTIPLIER + token[1:]]
        gram = (gram ^ gram >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        gram ^= gram >> np.uint64(32)
        keys.append(gram >> drop & ~odd)
    return keys, place, sizes


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, ascending, and where each key stands among them.
    Sorted range by range, which takes less memory than all at once."""
    ranges = len(keys) // SORTED_KEYS + 1
    within = (keys >> np.uint64(8 * _KEY_BYTES - 16)) * np.uint64(ranges) >> np.uint64(16)
    within = within.astype(np.int32)
    found, at, before = [], np.empty(len(keys), np.int32), 0
    for k in range(ranges):
        own = np.flatnonzero(within == k)
        distinct, places = _sorted_out(keys[own])
        at[own] = places + before
        before += len(distinct)
        found.append(distinct)
    return np.concatenate(found), at


def _sorted_out(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same in one go.

    Sorting numbers is much faster than sorting places by them, so each place
    is put into the lowest bits of its key; the few keys that differ in these
    bits only are set right afterwards."""
    bits = np.uint64(len(keys).bit_length())
    top = keys << np.uint64(64 - 8 * _KEY_BYTES) >> bits << bits
    order = (np.sort(top | np.arange(len(keys), dtype=np.uint64)) & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
    ascending = keys[order]
    if (ascending[1:] < ascending[:-1]).any():
        again = np.argsort(ascending, kind="stable")
        order, ascending = order[again], ascending[again]
    new = np.r_[True, ascending[1:] != ascending[:-1]][: len(keys)]
    at = np.empty(len(keys), np.int64)
    at[order] = np.cumsum(new) - 1
    return ascending[new], at


def _inside(values: list[np.ndarray], place: np.ndarray) -> np.ndarray:
    """Values of the n-grams that lie within one text, one length after the other."""
    return np.concatenate([x[place >= k] for k, x in enumerate(values)])


def _packed(values: np.ndarray) -> bytes:
    """Numbers, compressed with all first bytes first; before that, their size."""
    raw = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def _unpacked(packed: bytes) -> np.ndarray:
    raw = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _ask(batches, order: int, parts: int):
    edges = np.array([(k << 8 * _KEY_BYTES) // parts for k in range(1, parts)], np.uint64)
    for batch in batches:
        for chunk, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
            docs = pa.ipc.open_stream(packed.as_buffer()).read_next_batch()
            keys, place, sizes = _ngrams(docs.column(2), order)
            trains = np.repeat(docs.column(1).to_numpy(zero_copy_only=False), sizes)
            keys = _inside(keys, place)
            grams, at = _distinct(keys)
            del keys
            counts = np.bincount(at, _inside([trains] * order, place), len(grams))
            cuts = np.r_[0, np.searchsorted(grams, edges), len(grams)].tolist()
            rows = [(k, a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield pa.RecordBatch.from_pydict({
                "chunk": pa.array([chunk] * len(rows), pa.int64()), "part": pa.array([k for k, _, _ in rows], pa.int64()),
                "grams": pa.array([_packed(np.diff(grams[a:b], prepend=np.uint64(0))) for _, a, b in rows], pa.binary()),
                "counts": pa.array([_packed(counts[a:b]) for _, a, b in rows], pa.binary())})


def _add_up(part: pa.Table) -> pa.Table:
    """The counts of one part's n-grams over all chunks, for each chunk in the
    order in which it asked.  The first row has the part's totals of words."""
    asked = [np.cumsum(_unpacked(x), dtype=np.uint64) for x in part["grams"].to_pylist()]
    grams, at = _distinct(np.concatenate(asked))
    counts = np.bincount(at, np.concatenate([_unpacked(x) for x in part["counts"].to_pylist()]), len(grams)).astype(np.int64)
    words = counts[grams & np.uint64(1) == 1]
    totals = {"n": words.sum(), "words": (words > 0).sum(), "once": (words == 1).sum(), "twice": (words == 2).sum()}
    ends = np.cumsum([len(x) for x in asked]).tolist()
    return pa.table({
        "chunk": part["chunk"], "part": part["part"],
        "counts": pa.array([_packed(counts[at[a:b]]) for a, b in zip([0, *ends], ends)], pa.binary()),
        **{name: pa.array([int(x)] + [0] * (len(ends) - 1), pa.int64()) for name, x in totals.items()}})


def _walk(chunk: pa.Table, answers: pa.Table, order: int, totals: tuple[int, int, int, int]) -> pa.Table:
    docs = pa.ipc.open_stream(chunk["docs"][0].as_buffer()).read_next_batch()
    keys, place, sizes = _ngrams(docs.column(2), order)
    counts = np.concatenate([_unpacked(x) for x in answers.sort_by("part")["counts"].to_pylist()]).astype(np.int64)
    inside = np.array([place >= k for k in range(order)])
    labels = np.zeros((order, len(place)), np.int32)
    labels[inside] = _distinct(_inside(keys, place))[1]
    del keys, inside
    words = counts[labels[0]]
    starts = np.cumsum(sizes) - sizes
    base = np.log10((words + 1) / (totals[0] + totals[1] + 1))
    return pa.table({
        "doc_id": docs.column(0), "n_tokens": pa.array(sizes), "n_known": pa.array(np.add.reduceat((words > 0).astype(np.int64), starts)),
        "train_tokens": pa.array(np.full(len(sizes), totals[0], np.int64)), "base_score": pa.array(np.add.reduceat(base, starts)),
        "score": pa.array(Automaton(labels, place, counts, totals).walk(sizes))})
