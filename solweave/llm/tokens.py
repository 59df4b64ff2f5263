"""Token ids of whole texts, encoding each distinct word once.

The tokenizer cuts text at white space before it merges anything, so the ids
of a text are the ids of its blank-separated words in turn.  Corpora repeat
most of their words; encoding distinct words and looking the rest up is several
times faster than encoding texts, with the same ids.
"""

from __future__ import annotations

import json
import os
import re
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Stands between words when many are encoded together; never cut or merged.
_MARK = "\x01"
#: Lower-case Latin letters, then marks at which the tokenizer always cuts.  An
#: apostrophe is no such mark: it can start an ending like 's.
_PLAIN = re.compile(r"([a-z\u00df-\u00f6\u00f8-\u00ff]+)([!-&(-/:-@\[-`{-~]*)")


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file as text, to be shipped with tasks.  ``path``
    defaults to ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


class TextEncoder:
    """Encodes texts with a tokenizer that lower-cases and drops white space.
    Texts that could hold special tokens, or the mark between words, are
    encoded as they are."""

    #: Words remembered at a time; past this the memory starts afresh.
    MOST_WORDS = 500_000

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.mark = self._plain([_MARK])[0]
        # The same merges for plain words, without the steps that leave them as they are.
        bare = json.loads(definition) | {"normalizer": None, "added_tokens": [], "pre_tokenizer": {
            "type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, {
                "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}}
        self.bare = Tokenizer.from_str(json.dumps(bare))
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self):
        self.known: dict[str, int] = {}
        self.words = Slices()
        # Parts of words: letters, and whatever else; none is a part too.
        self.stems, self.rest = {"": 0}, {"": 0}
        self.stem_ids, self.rest_ids = Slices(empty=1), Slices(empty=1)

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.uint32) for e in found]

    def _learn(self, new: list[str]) -> None:
        """Remember the ids of words not met before."""
        stems, rest, cut = self.stems, self.rest, _PLAIN.fullmatch
        before = len(stems), len(rest)
        places = []
        for word in new:
            stem, tail = m.groups() if (m := cut(word)) else ("", word)
            places += stems.setdefault(stem, len(stems)), rest.setdefault(tail, len(rest))
        for parts, start, ids, encode in ((stems, before[0], self.stem_ids, self._encode_plain),
                                          (rest, before[1], self.rest_ids, self._encode_other)):
            fresh = list(islice(parts, start, None))
            for k in range(0, len(fresh), 4096):
                ids.add(*encode(fresh[k : k + 4096]))
        pairs = np.array(places, np.int64).reshape(-1, 2)
        pairs[:, 1] += len(stems)
        ids, sizes = Slices(self.stem_ids, self.rest_ids).take(pairs.ravel())
        self.words.add(ids, sizes.reshape(-1, 2).sum(axis=1))

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(self.bare.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        return ids, np.diff(np.r_[-1, np.flatnonzero(self.ends[ids])])

    def _encode_other(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = self._plain([f" {_MARK} ".join(words)])[0]
        marks = np.flatnonzero(ids == self.mark[0])
        return np.delete(ids, marks), np.diff(np.r_[-1, marks, len(ids)]) - 1

    def encode(self, texts: pa.Array, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row and the number of ids of each text.  ``end`` is
        appended to each text.  Null is encoded as empty."""
        if len(self.known) > self.MOST_WORDS:
            self._forget()
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        odd = pc.or_(pc.match_substring(texts, "<|"), pc.match_substring(texts, _MARK))
        own = pc.ascii_split_whitespace(pc.ascii_lower(pc.if_else(odd, "", texts)))
        words = own.flatten().dictionary_encode()
        distinct, known = words.dictionary.to_pylist(), self.known
        if new := [w for w in distinct if w not in known]:
            known.update(zip(new, range(len(known), len(known) + len(new))))
            self._learn(new)
        places = np.array([known[w] for w in distinct], np.int64)
        ids, sizes = self.words.take(places[words.indices.to_numpy(zero_copy_only=False)] if len(words) else places)
        bounds = np.r_[0, np.cumsum(sizes)][own.offsets.to_numpy() - own.offsets[0].as_py()]
        lengths = np.diff(bounds)
        if pc.any(odd).as_py():
            plain = dict(zip(np.flatnonzero(odd.to_numpy(zero_copy_only=False)), self._plain(texts.filter(odd).to_pylist())))
            parts = [plain.get(k, ids[a:b]) for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            ids, lengths = np.concatenate(parts), np.array([len(p) for p in parts], np.int64)
        if end is not None:
            ids = np.insert(ids, np.cumsum(lengths), np.uint32(end))
            lengths = lengths + 1
        return ids, lengths


def shared_encoder(spark: SparkSession, tokenizer: str | None = None) -> Broadcast:
    """What ``encoder_of`` needs in tasks.  A broadcast value stays in a Python
    worker from one task to the next, and so do the words learned with it."""
    return spark.sparkContext.broadcast({"definition": tokenizer_json(tokenizer)})


def encoder_of(shared: Broadcast) -> TextEncoder:
    held = shared.value
    if "encoder" not in held:
        held["encoder"] = TextEncoder(held["definition"])
    return held["encoder"]


def few_at_a_time(batches, rows: int = 2000):
    """The same rows in smaller batches: ids take several times the memory of
    their text while they are looked up."""
    for batch in batches:
        for k in range(0, batch.num_rows, rows):
            yield batch.slice(k, rows)


class Slices:
    """A growing list of number sequences, kept in a row."""

    def __init__(self, *others: "Slices", empty: int = 0):
        self.values = [np.zeros(0, np.uint32), *(v for o in others for v in o.values)]
        self.sizes = [np.zeros(empty, np.int64), *(v for o in others for v in o.sizes)]

    def sizes_of(self) -> np.ndarray:
        return np.concatenate(self.sizes)

    def add(self, values: np.ndarray, sizes: np.ndarray) -> None:
        self.values.append(values)
        self.sizes.append(sizes)

    def take(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequences at ``places`` in a row, and their sizes."""
        self.values, self.sizes = [np.concatenate(self.values)], [np.concatenate(self.sizes)]
        first, sizes = (np.cumsum(self.sizes[0]) - self.sizes[0])[places], self.sizes[0][places]
        at = np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
        return self.values[0][at + np.arange(len(at))], sizes
