"""Distributed sums of per-row vectors, computed with NumPy inside tasks.

Each task turns its Arrow batches into dense arrays, reduces them to one
fixed-length vector (for example the entries of a Gram matrix), and Spark
sums those vectors across tasks with an aggregation keyed by position. The
driver receives one number per position: O(d^2) values for d features,
whatever the row count. The plan is the same for every call with the same
shape, so iterative fits do not recompile code on each pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors that one task or the driver adds up.
GROUP = 64


def summed(df: DataFrame, columns: list[str], batch_fn: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum ``batch_fn(batch)`` over all rows of ``df[columns]`` (float64 arrays, NaN for null)."""

    def run(batches):
        acc = np.zeros(size)
        for pdf in batches:
            if len(pdf):
                acc += batch_fn(pdf.to_numpy(dtype=float, na_value=np.nan))
        yield pd.DataFrame({"v": [acc.tolist()]})

    parts = df.select(*[F.col(f"`{c}`").cast("double").alias(f"c{i}") for i, c in enumerate(columns)]).mapInPandas(
        run, "v array<double>"
    )
    rows = parts.select(F.posexplode("v").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("x")).collect()
    out = np.zeros(size)
    for r in rows:
        out[r["i"]] = r["x"]
    return out


def summed_vectors(df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], size: int, tasks: int) -> np.ndarray:
    """Sum ``batch_fn(batch)`` over all Arrow batches of ``df``, which has about ``tasks`` partitions.

    The vectors of many tasks are added up in groups, so the driver receives a few dozen at most.
    """

    def add_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((batch_fn(b) for b in batches if b.num_rows), np.zeros(size))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["v"])

    def add_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((np.frombuffer(v) for b in batches for v in b.column("v").to_pylist()), np.zeros(size))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["v"])

    parts = df.mapInArrow(add_batches, "v binary")
    while tasks > GROUP:
        tasks = -(-tasks // GROUP)
        parts = parts.repartition(tasks).mapInArrow(add_vectors, "v binary")
    return sum((np.frombuffer(row.v) for row in parts.collect()), np.zeros(size))


def summed_blocks(blocks: RDD[pa.RecordBatch], block_fn: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """Sum ``block_fn(block)`` over cached blocks, for fits whose many short passes would mostly wait for plans and copies."""

    def add(own: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        yield sum(map(block_fn, own), np.zeros(size))

    parts = blocks.mapPartitions(add)
    return sum(parts.collect()) if parts.getNumPartitions() <= GROUP else parts.treeReduce(np.add)


def class_moments(df: DataFrame, features: list[str], label: str) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Per 0/1 class: row count, sum of x and sum of x x^T, in one pass."""
    d = len(features)
    block = 1 + d + d * d

    def fn(a: np.ndarray) -> np.ndarray:
        x, y = a[:, :d], a[:, d]
        out = []
        for c in (0, 1):
            xc = x[y == c]
            out += [np.array([len(xc)]), xc.sum(axis=0), (xc.T @ xc).ravel()]
        return np.concatenate(out)

    v = summed(df, list(features) + [label], fn, 2 * block)
    res = {}
    for c in (0, 1):
        b = v[c * block:(c + 1) * block]
        res[c] = (b[0], b[1:1 + d], b[1 + d:].reshape(d, d))
    return res
