"""Score text quality from trusted good examples and unlabelled text.

Bad text comes in more forms than anyone labels, so the classifier learns from positives
and unlabelled documents alone. It minimises the non-negative unbiased risk: the loss of the
positives as positives, weighted by the class prior, plus the loss of all unlabelled text as
negatives less what its positives contribute, which is held at zero or above so that a
flexible model cannot push it below (Kiryo et al., 2017).

Features describe the form of a text and are computed from its bytes: shares of capitals,
digits, punctuation and repeated words, word and line lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.learning import SAMPLE_ROWS, minimise, sampled, sigmoid
from tidewater.llm.text import NOT_SPACE, byte_slices, word_hashes, word_spans

#: Byte classes whose shares are features.
CLASSES = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", "\n", ".,;:'\"()-", "!", "?",
           "*#$%&@^~=+_", "|<>{}[]/\\"]
_CLASS = np.zeros(256, np.int64)
for _i, _chars in enumerate(CLASSES):
    _CLASS[[ord(c) for c in _chars]] = _i + 1
N_FEATURES = 3 * (len(CLASSES) + 6) + 1


def form_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of features for each text."""
    n = len(offsets) - 1
    text = np.repeat(np.arange(n), np.diff(offsets))
    width = len(CLASSES) + 1
    counts = np.bincount(text * width + _CLASS[data], minlength=n * width).reshape(n, width)
    begin, end, first = word_spans(data, offsets, NOT_SPACE)
    words, many = word_hashes(data, begin, end), np.diff(first)
    owner = np.repeat(np.arange(n), many)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    order = np.lexsort((words, owner))
    fresh = np.ones(len(words), bool)
    fresh[1:] = (words[order][1:] != words[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    per = lambda x, by: x / np.maximum(by, 1)
    long = np.bincount(owner, (end - begin) > 20, n)
    shares = np.column_stack([
        per(counts[:, 1:], np.diff(offsets)[:, None]), per(np.bincount(owner, again, n), many),
        1 - per(np.bincount(owner[order], fresh, n), many) / np.maximum(1, np.log1p(many) / 5), per(long, many),
        per(np.bincount(owner, end - begin, n), many) / 20, np.log1p(many) / 10, many == 0])
    # Steps besides the shares themselves: a little junk may matter as much as a lot.
    return np.column_stack([shares, np.sqrt(np.abs(shares)), np.tanh(shares * 50), np.ones(n)])


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                            decay: float = 1e-3) -> np.ndarray:
    """Weights that minimise the non-negative risk under the logistic loss."""
    middle, scale = unlabelled.mean(axis=0), np.maximum(unlabelled.std(axis=0), 1e-2)
    middle[-1], scale[-1] = 0, 1  # the constant feature
    positive, unlabelled = (np.clip((x - middle) / scale, -20, 20) for x in (positive, unlabelled))

    def gradient(w: np.ndarray) -> np.ndarray:
        sp, su = sigmoid(positive @ w), sigmoid(unlabelled @ w)
        as_positive = prior * (positive * (sp - 1)[:, None]).mean(axis=0)
        as_negative = (unlabelled * su[:, None]).mean(axis=0) - prior * (positive * sp[:, None]).mean(axis=0)
        risk = np.mean(-np.log1p(-su + 1e-12)) - prior * np.mean(-np.log1p(-sp + 1e-12))
        # Below zero the negative part is overfitted: step back up instead.
        return (as_positive + as_negative if risk >= 0 else -as_negative) + decay * w

    w = minimise(gradient, np.zeros(positive.shape[1]), steps=1500) / scale
    w[-1] -= w @ middle
    return w


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives among ``unlabelled``, told from the two samples alone.

    Half of each sample ranks texts by how much they look like positives. In the other half the
    best-ranked texts are nearly all positives, so the share of the unlabelled ones that rank so
    high, against the same share of the positives, is the prior; the cut is taken where this
    ratio, with a margin for its sampling error, is smallest (Garg et al., 2021).
    """
    if min(len(positive), len(unlabelled)) < 2:
        return 0.5
    weights = fit_positive_unlabelled(positive[::2], unlabelled[::2], 0.5)
    p, u = np.sort(positive[1::2] @ weights), np.sort(unlabelled[1::2] @ weights)
    above_p, above_u = (1 - np.searchsorted(x, p, "left") / len(x) for x in (p, u))
    margin = np.sqrt(np.log(40) / 2 / len(p)) + np.sqrt(np.log(40) / 2 / len(u))
    best = np.argmin((above_u + margin) / above_p)
    return float(np.clip(above_u[best] / above_p[best], 0.01, 0.99))


def _features_of(texts: DataFrame) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in byte_slices(batch):
                rows = form_features(data, offsets)
                yield pa.record_batch({"x": pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), N_FEATURES)
                                       .cast(pa.list_(pa.float64()))})
    rows = texts.select("text").mapInArrow(run, "x array<double>").toArrow()  # bounded by the sample
    return rows.column("x").combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)


def train(positive: DataFrame, unlabelled: DataFrame) -> np.ndarray:
    """Fit on two tables with a ``text`` column, small enough to gather their features."""
    p, u = _features_of(positive), _features_of(unlabelled)
    if not len(p) or not len(u):
        return np.zeros(N_FEATURES)
    return fit_positive_unlabelled(p, u, estimate_prior(p, u))


def score_quality(docs: DataFrame, weights: np.ndarray, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on).

    Only ``text`` is looked at. NULL and empty texts get the score of a text without words.
    Columns of ``docs`` with these two names are replaced; repeated rows score alike.
    """
    kept = [c for c in docs.columns if c not in ("score", "predicted")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in byte_slices(batch):
                yield pa.record_batch({c: rows.column(c) for c in kept}
                                      | {"score": sigmoid(form_features(data, offsets) @ weights)})
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema)
    return (docs.select(*kept).mapInArrow(run, f"{schema}, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def classify_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3,
                       limit: int = SAMPLE_ROWS) -> DataFrame:
    """Score ``docs`` by a classifier trained on those marked good in ``labels`` and on all others.

    A fifth of the documents, chosen by ``doc_id``, is held out: ``held_out`` marks it and
    nothing is learned from it. Rows marked bad play no part, and the class prior comes from the
    texts themselves. Without good rows every text scores one half.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    good = labels.where(~held_out & (F.col("quality") == 1)).select("doc_id")
    texts, others = docs.select("doc_id", "text"), docs.select("doc_id").where(~held_out)
    weights = train(sampled(texts, good, limit), sampled(texts, others, limit))
    return score_quality(docs.withColumn("held_out", F.coalesce(held_out, F.lit(False))), weights, threshold)
