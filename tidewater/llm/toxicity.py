"""Grade how toxic texts are by cumulative-link ordinal regression over sparse word features.

Severity grades are ordered: one set of word weights places a text on a line, and ordered
thresholds cut that line into grades, ``P(grade > k) = sigmoid(score - threshold_k)``. The
expected severity is the sum of these probabilities. The features are words and word
beginnings, which catch inflected and compound forms. Only those clearly commoner in toxic
examples carry a weight, so long clean texts do not add up to a toxic one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.learning import SAMPLE_ROWS, minimise, sampled, sigmoid
from tidewater.llm.text import ALPHANUMERIC, LOWER, Hasher, byte_slices, lookup, word_spans

#: How sure a word's excess in toxic examples must be, in standard deviations.
CERTAINTY = 5.0
#: Bytes of the word beginnings that are features besides the words.
BEGINNINGS = (4, 5, 6, 7)


def _text_words(batch: pa.RecordBatch, known: np.ndarray | None = None
                ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Row slices with ``(text, feature)`` pairs, of ``known`` features only if given."""
    for rows, data, offsets in byte_slices(batch):
        begin, end, first = word_spans(data, offsets, ALPHANUMERIC)
        owner, hasher, texts, found = np.repeat(np.arange(len(offsets) - 1), np.diff(first)), Hasher(LOWER[data]), [], []
        for size in (0, *BEGINNINGS):
            some = np.flatnonzero(end - begin >= size)
            features = hasher.spans(begin[some], begin[some] + size if size else end) ^ np.uint64(size)
            if known is not None:
                at, _ = lookup(features, known)
                some, features = some[at], features[at]
            texts.append(owner[some])
            found.append(features)
        yield rows, np.concatenate(texts), np.concatenate(found)


class SeverityModel:
    """Features with weights, and the thresholds between grades."""

    def __init__(self, words: np.ndarray, weights: np.ndarray, thresholds: np.ndarray):
        self.words, self.weights, self.thresholds = words, weights, thresholds

    def features(self, owner: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(text, word index)`` of the weighted words, each once per text."""
        hit, word = lookup(words, self.words)
        pairs, size = np.unique(owner[hit] * len(self.words) + word), max(1, len(self.words))
        return pairs // size, pairs % size

    def above(self, owner: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
        """``P(grade > k)`` for each of ``n`` texts and each threshold k."""
        text, word = self.features(owner, words)
        return sigmoid(np.bincount(text, self.weights[word], n)[:, None] - self.thresholds)


def telling_features(examples: DataFrame) -> np.ndarray:
    """Features clearly commoner in toxic examples, from ``(text, severity)``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, owner, found in _text_words(batch):
                order = np.lexsort((owner, found))
                owner, found = owner[order], found[order]
                once = np.append(True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1]))[:len(found)]
                owner, found = owner[once], found[once]
                first = np.flatnonzero(np.append(True, found[1:] != found[:-1])[:len(found)])
                toxic = rows.column("severity").to_numpy()[owner] > 0
                if len(first):
                    yield pa.record_batch({
                        "feature": found[first].view(np.int64), "seen": np.diff(np.append(first, len(found))),
                        "toxic": np.add.reduceat(toxic.astype(np.int64), first)})

    share = examples.agg(F.avg((F.col("severity") > 0).cast("int"))).first()[0] or 0.0
    expected, spread = F.col("seen") * share, F.sqrt(F.col("seen") * share * (1 - share) + 1e-9)
    telling = (examples.mapInArrow(count, "feature long, seen long, toxic long").groupBy("feature")
               .agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))
               .where((F.col("toxic") >= 3) & (F.col("toxic") - expected > spread * CERTAINTY)))
    return np.sort(telling.select("feature").toArrow().column(0).to_numpy().view(np.uint64))


def fit(text: np.ndarray, word: np.ndarray, grades: np.ndarray, words: np.ndarray) -> SeverityModel:
    """Fit weights and thresholds to texts whose features are the pairs ``(text, word)``."""
    n, top, size = len(grades), int(grades.max(initial=0)), len(words)
    if not top:
        return SeverityModel(np.empty(0, np.uint64), np.empty(0), np.full(1, 40.0))

    # Thresholds are kept in order as a first one and positive steps between the rest.
    def split(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x[:size], x[size] + np.concatenate([[0], np.cumsum(np.exp(x[size + 1:]))])

    def gradient(x: np.ndarray) -> np.ndarray:
        w, cut = split(x)
        line = np.bincount(text, w[word], n)
        edge = np.column_stack([np.ones(n), sigmoid(line[:, None] - cut), np.zeros(n)])
        slope = edge * (1 - edge)
        at = np.arange(n)
        chance = np.maximum(edge[at, grades] - edge[at, grades + 1], 1e-9)
        by_line = -(slope[at, grades] - slope[at, grades + 1]) / chance / n
        by_cut = np.zeros((n, top + 2))
        by_cut[at, grades] += slope[at, grades] / chance / n
        by_cut[at, grades + 1] -= slope[at, grades + 1] / chance / n
        steps = np.cumsum(by_cut[:, 1:-1].sum(axis=0)[::-1])[::-1]
        return np.concatenate([np.bincount(word, by_line[text], size) + 1e-5 * w, steps[:1],
                               steps[1:] * np.exp(x[size + 1:])])

    x = minimise(gradient, np.concatenate([np.ones(size), [1.0], np.zeros(top - 1)]), steps=1500)
    return SeverityModel(words, *split(x))


def train(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE_ROWS) -> SeverityModel:
    """Fit on at most ``limit`` documents with a ``severity`` in ``labels`` (0: clean).

    Where labels only tell toxic (1) from clean, a toxic text becomes grade 2 if it holds more
    telling features than the average toxic one.
    """
    known = labels.where("severity is not null").select("doc_id", F.col("severity").cast("int"))
    examples = sampled(docs.select("doc_id", "text"), known, limit).select("text", "severity")
    words = telling_features(examples)
    model = SeverityModel(words, np.zeros(len(words)), np.zeros(1))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, owner, found in _text_words(batch, words):
                text, word = model.features(owner, found)
                cuts = np.searchsorted(text, np.arange(rows.num_rows + 1)).astype(np.int32)
                yield pa.record_batch({"severity": rows.column("severity"), "words": pa.ListArray.from_arrays(
                    pa.array(cuts), pa.array(word.astype(np.int32)))})

    found = examples.mapInArrow(find, "severity int, words array<int>").toArrow()  # one short row per example
    grades = found.column("severity").to_numpy().astype(np.int64)
    lists = found.column("words").to_pylist()
    many = np.array([len(x) for x in lists], dtype=np.int64)
    if grades.max(initial=0) == 1:
        grades = grades + ((grades == 1) & (many > many[grades == 1].mean()))
    return fit(np.repeat(np.arange(len(many)), many), np.array([w for x in lists for w in x], dtype=np.int64), grades, words)


def grade_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``(doc_id, severity, expected_severity, toxic)``, one row per row of ``docs``.

    ``severity`` is the highest grade that is likelier reached than not, ``expected_severity``
    the mean grade, ``toxic`` is true from grade 1 on. NULL and empty texts hold no words and
    so are clean; repeated rows are graded alike.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, owner, words in _text_words(batch, model.words):
                above = model.above(owner, words, rows.num_rows)
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "severity": (above >= 0.5).sum(axis=1).astype(np.int32),
                                       "expected_severity": above.sum(axis=1), "toxic": above[:, 0] >= 0.5})
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, severity int, expected_severity double, toxic boolean")
