"""Small numeric helpers for classifiers that are fitted on a bounded sample of labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a classifier is fitted on at most.
SAMPLE_ROWS = 20_000


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def labelled_sample(labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` of ``labels`` (``doc_id``, ``label``), spread evenly over the ids; null labels are left out."""
    own = labels.select(F.col("doc_id").cast("long"), F.col("label").cast("int")).where("doc_id IS NOT NULL AND label IN (0, 1)")
    return own.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)


def adam(parameters: list[np.ndarray], gradient, steps: int, rate: float = 0.01) -> None:
    """Change ``parameters`` in place to lower the loss whose gradients ``gradient(step)`` returns."""
    first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        for p, g, m, v in zip(parameters, gradient(step), first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
