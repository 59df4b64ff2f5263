"""A quality classifier: histogram gradient-boosted trees over text statistics.

Statistics are measured on whole texts in Spark tasks.  The trees are fitted on
at most ``max_rows`` labelled documents (a fixed choice by hashed id, so a run
repeats exactly) and then flattened into arrays: scoring moves all rows of a
batch down all levels of all trees at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent short words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    b"a and are as at be by for from he in is it of on that the this to was with "
    b"als auf das den der des die ein eine f\xc3\xbcr im ist mit nicht sich sie und von zu "
    b"au dans de du elle en est et il la le les par pas pour que qui sur un une "
    b"al con del el es lo los las no para por se su una y".split()
)
STATISTICS = (
    "log_bytes", "log_words", "mean_word", "distinct_words", "stop_words", "long_words", "repeated_next",
    "top_word", "lines", "distinct_lines", "upper", "lower", "digits", "space", "non_ascii", "sentence_marks",
    "other_marks", "top_mark", "capitals_per_word", "marked_words", "letter_entropy", "distinct_pairs",
)


def _byte_class(members: bytes) -> np.ndarray:
    out = np.zeros(256)
    out[list(members)] = 1
    return out


_UPPER, _LOWER, _DIGIT = (_byte_class(bytes(range(a, b + 1))) for a, b in ((65, 90), (97, 122), (48, 57)))
_SPACE, _HIGH, _SENTENCE = _byte_class(b" \t\n\r\x0b\x0c"), _byte_class(bytes(range(128, 256))), _byte_class(b".,;:?'\"-")
_OTHER = 1 - np.clip(_UPPER + _LOWER + _DIGIT + _SPACE + _HIGH + _SENTENCE, 0, 1)
_CLASSES = np.stack([_UPPER, _LOWER, _DIGIT, _SPACE, _HIGH, _SENTENCE, _OTHER], axis=1)


def statistics(text: str | None) -> list[float]:
    """The values named in ``STATISTICS``; all zero for null or empty text."""
    raw = (text or "").encode()
    if not raw:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    upper, lower, digits, space, high, sentence, other = (counts @ _CLASSES / len(raw)).tolist()
    words = raw.lower().split()
    n = max(1, len(words))
    tally: dict[bytes, int] = {}
    for w in words:
        tally[w] = tally.get(w, 0) + 1
    lines = raw.split(b"\n")
    letters = counts[97:123] + counts[65:91]
    share = letters[letters > 0] / max(1, letters.sum())
    return [
        float(np.log1p(len(raw))), float(np.log1p(len(words))), (len(raw) * (1 - space)) / n, len(tally) / n,
        sum(tally.get(w, 0) for w in STOP_WORDS) / n, sum(c for w, c in tally.items() if len(w) > 20) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n, max(tally.values(), default=0) / n,
        len(lines) / n, len(set(lines)) / len(lines), upper, lower, digits, space, high, sentence, other,
        float((counts * _OTHER).max()) / len(raw), counts[65:91].sum() / n,
        sum(c for w, c in tally.items() if not w[-1:].isalnum() and w[-1] < 128) / n,
        float(-(share * np.log(share)).sum()), len(set(zip(words, words[1:]))) / n,
    ]


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of one depth, flattened.  Inner node k of a tree
    has children 2k+1 and 2k+2; a row goes right if its value is above the
    node's threshold."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes
    leaf: np.ndarray  # trees x leaves
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        inner = self.feature.shape[1]
        tree, row = np.arange(len(self.feature))[None, :], np.arange(len(x))[:, None]
        at = np.zeros((len(x), len(self.feature)), int)
        for _ in range(inner.bit_length()):
            at = 2 * at + 1 + (x[row, self.feature[tree, at]] > self.threshold[tree, at])
        return 1 / (1 + np.exp(-(self.start + self.leaf[tree, at - inner].sum(axis=1))))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
              bins: int = 64, smoothing: float = 1.0) -> Trees:
    """Boosted trees on logistic loss.  Values are binned at quantiles once;
    each level of a tree then needs one histogram of gradients per feature.
    Without rows, or with one label only, scores are (nearly) constant."""
    inner, n_features = 2**depth - 1, x.shape[1]
    mean = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(mean / (1 - mean)))
    feature, threshold = np.zeros((trees, inner), int), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if not len(y):
        return Trees(feature, threshold, leaf, start)
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(n_features)]
    binned = np.stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    total = np.full(len(y), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        g, h = y - p, p * (1 - p)
        node = np.zeros(len(y), int)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best, choice = np.full(width, 1e-6), [(0, None)] * width
            for f in range(n_features):
                key = (node - first) * bins + binned[:, f]
                gs = np.bincount(key, g, width * bins).reshape(width, bins).cumsum(axis=1)
                hs = np.bincount(key, h, width * bins).reshape(width, bins).cumsum(axis=1)
                g_all, h_all = gs[:, -1:], hs[:, -1:]
                gain = (gs**2 / (hs + smoothing) + (g_all - gs) ** 2 / (h_all - hs + smoothing)
                        - g_all**2 / (h_all + smoothing))[:, : len(cuts[f])]
                for k in range(width if gain.shape[1] else 0):
                    b = int(gain[k].argmax())
                    if gain[k, b] > best[k]:
                        best[k], choice[k] = gain[k, b], (f, b)
            right = np.zeros(len(y), bool)
            for k, (f, b) in enumerate(choice):
                if b is not None:
                    feature[t, first + k], threshold[t, first + k] = f, cuts[f][b]
                    right |= (node == first + k) & (binned[:, f] > b)
            node = 2 * node + 1 + right
        node -= inner
        leaf[t] = rate * np.bincount(node, g, inner + 1) / (np.bincount(node, h, inner + 1) + smoothing)
        total += leaf[t][node]
    return Trees(feature, threshold, leaf, start)


def train(labelled: DataFrame, max_rows: int = 20_000) -> Trees:
    """Fit on ``labelled`` (``doc_id``, ``text``, ``label`` 0 or 1).  At most
    ``max_rows`` rows take part, those that :func:`chosen` gives; rows with a
    null label do not.  Texts are measured where they lie, and only the
    statistics move."""
    rows = labelled.where("label is not null").select(
        "text", F.col("label").cast("double").alias("label"), F.col("doc_id").cast("long").alias("doc_id"))
    measured = _measured(rows, lambda batch, x: [
        batch.column(1), batch.column(2), pa.array(list(x), pa.list_(pa.float64()))], "label double, doc_id long, x array<double>")
    found = chosen(measured, max_rows).toPandas()
    x = np.array(found["x"].tolist(), float).reshape(-1, len(STATISTICS))
    return fit_trees(x, found["label"].to_numpy(float))


def chosen(labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """The rows (``doc_id``, ``label``) with the smallest hashed ids."""
    return labels.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)


def scores(docs: DataFrame, model: Trees) -> DataFrame:
    """``(doc_id, score)`` for every document: the probability of label 1.
    Null and empty texts are scored alike."""
    return _measured(docs.select("text", F.col("doc_id").cast("long").alias("doc_id")), lambda batch, x: [
        batch.column(1), pa.array(model.score(x))], "doc_id long, score double")


def accepted(docs: DataFrame, model: Trees, threshold: float) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all
    their columns."""
    text = docs.columns.index("text")

    def run(batches):
        for batch in batches:
            x = np.array([statistics(t) for t in batch.column(text).to_pylist()], float).reshape(-1, len(STATISTICS))
            yield batch.filter(pa.array(model.score(x) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def _measured(df: DataFrame, result, schema: str) -> DataFrame:
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches):
        for batch in batches:
            x = np.array([statistics(t) for t in batch.column(0).to_pylist()], float).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays(result(batch, x), names)

    return df.mapInArrow(run, schema)
