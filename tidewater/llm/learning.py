"""Labelled samples, hashed text features and a small optimiser for the text classifiers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The most rows that a classifier is fitted on.
SAMPLE_ROWS = 10_000


def sampled(rows: DataFrame, among: DataFrame, limit: int = SAMPLE_ROWS) -> DataFrame:
    """``rows`` of at most ``limit`` ids of ``among``: all, or those with the smallest hashes.

    Columns of ``among`` other than ``doc_id`` come along. Its rows are few and small, so they
    are sent to the texts rather than the texts to them.
    """
    chosen = among.orderBy(F.xxhash64(F.lit("sample"), "doc_id"), "doc_id").limit(limit)
    return rows.join(F.broadcast(chosen), "doc_id")


def minimise(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int = 400,
             rate: float = 0.05) -> np.ndarray:
    """Adam with a falling step size; enough for the few parameters that these models have."""
    x, m, v = start.astype(float).copy(), np.zeros(start.shape), np.zeros(start.shape)
    for t in range(1, steps + 1):
        g = gradient(x)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        x -= rate * (1 - t / (steps + 1)) * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-9)
    return x


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
