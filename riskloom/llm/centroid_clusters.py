"""Exact integer k-means over a table of distances to fixed pivots (LAESA).

Each vector's distances to a few pivots are stored once. In every round the
distances from the pivots to the centroids give, by the triangle inequality,
a lower bound on the distance from each vector to each centroid. Only
centroids whose bound could still win get an exact integer distance.

Tasks sum their own vectors by cluster, so Spark shuffles one row per task,
cluster and component, however large a cluster is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.scratch import Scratch
from riskloom.llm.vectors import finite, lists, matrix, whole_numbers

#: Pivots whose distances to every vector are stored, at most.
PIVOTS = 6


def squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return ((x - y) ** 2).sum(axis=-1)


def spread_out(x: np.ndarray, size: int) -> np.ndarray:
    """Up to ``size`` different rows of ``x``, each as far as possible from those before it."""
    chosen = x[:1]
    away = squared(x, x[0]) if len(x) else np.zeros(0)
    while len(chosen) < size and away.max(initial=0) > 0:
        chosen = np.vstack([chosen, x[away.argmax()]])
        away = np.minimum(away, squared(x, chosen[-1]))
    return chosen


def nearest(x: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid (ties: the smaller number) and its squared distance.

    ``to_pivots`` holds the distances from the rows to ``pivots``.
    """
    bound = np.zeros((len(x), len(centroids)))
    for p, pivot in enumerate(pivots):
        np.maximum(bound, np.abs(to_pivots[:, p, None] - np.sqrt(squared(centroids, pivot))), out=bound)
    least = np.maximum(bound - 1e-6, 0) ** 2
    best = bound.argmin(axis=1)
    distance = squared(x, centroids[best])
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((least[:, number] <= distance) & (best != number))
        found = squared(x[rows], centroid)
        better = (found < distance[rows]) | ((found == distance[rows]) & (number < best[rows]))
        best[rows[better]], distance[rows[better]] = number, found[better]
    return best, distance


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, length: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """``vec_id``, ``cluster``, squared ``distance`` to its ``centroid``, ``cluster_inertia`` and ``inertia`` of each vector.

    ``vectors`` has ``vec_id`` and ``embedding``. Vectors with another number of
    components than ``length``, or with null or non-finite ones, are left out.
    Components become ``floor(scale * x)``. The first centroids are the vectors
    with the smallest SHA-256 of ``<seed>:<vec_id>``; rows without an id come
    last, and fewer vectors than ``clusters`` give fewer clusters. A centroid
    moves to the floor of its vectors' mean; one without vectors stays.
    Repeated rows count each. Other columns are ignored.
    """
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession, "centroids")
    own = vectors.select(F.col("vec_id").cast("long"), "embedding").where((F.size("embedding") == length) & finite("embedding"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    first = own.orderBy(order, "embedding").limit(clusters).collect()
    centroids = whole_numbers(np.array([r.embedding for r in first], np.float64).reshape(-1, length), scale)
    pivots = spread_out(centroids, PIVOTS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_numbers(matrix(batch.column("embedding"), length), scale)
            away = np.sqrt(np.stack([squared(x, p) for p in pivots], axis=1)) if len(x) else np.zeros((0, len(pivots)))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), lists(x.astype(np.int32)), lists(away)], ["vec_id", "vector", "to_pivots"])

    table = scratch.write(own.mapInArrow(measure, "vec_id long, vector array<int>, to_pivots array<double>"))

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            x = matrix(batch.column("vector"), length).astype(np.int64)
            yield batch.column("vec_id"), x, *nearest(x, matrix(batch.column("to_pivots"), len(pivots)), centroids, pivots)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), length + 1), np.int64)
        for _, x, cluster, _ in assigned(batches):
            for number in np.unique(cluster):
                members = x[cluster == number]
                totals[number] += np.append(members.sum(axis=0), len(members))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["place", "total"])

    for _ in range(rounds if first else 0):
        totals = np.zeros(len(centroids) * (length + 1), np.int64)
        for row in table.mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect():
            totals[row.place] = row.total
        *components, count = totals.reshape(-1, length + 1).T
        centroids = np.where(count[:, None] > 0, np.stack(components, axis=1) // np.maximum(count, 1)[:, None], centroids)

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vec_id, _, cluster, distance in assigned(batches):
            yield pa.RecordBatch.from_arrays([vec_id, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    result = scratch.write(table.mapInArrow(members, "vec_id long, cluster int, distance long"))
    scratch.drop(table)
    inertia = {row.cluster: row.total for row in result.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    facts = [(number, inertia[number], sum(inertia.values()), centroids[number].tolist()) for number in sorted(inertia)]
    clusters_found = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return result.join(F.broadcast(clusters_found), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
