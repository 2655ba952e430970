"""What the text classifiers share: the bounded sample they learn from, and a gradient descent."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a classifier learns from at most; the scores cover all documents.
SAMPLE_ROWS = 20_000


def learning_rows(docs: DataFrame, labels: DataFrame, label: str, learn, most: int = SAMPLE_ROWS) -> DataFrame:
    """``(text, label)`` of at most ``most`` documents that have the label and where ``learn`` holds, in hash order of their ids."""
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & learn(F.col("doc_id")))
    chosen = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def descend(gradient: Callable[[np.ndarray], np.ndarray], size: int, steps: int = 600, rate: float = 0.05) -> np.ndarray:
    """Weights after ``steps`` of Adam from zero, with a rate that falls to nothing."""
    w, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for k in range(1, steps + 1):
        g = gradient(w)
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        w -= rate * (1 - k / (steps + 1)) * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.999**k)) + 1e-9)
    return w
