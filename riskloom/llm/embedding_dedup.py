"""Near-duplicate vectors through an inverted multi-index.

Each half of a vector has its own codebook, and the pairs of codes form a grid
of cells. A vector is stored in the cell of its nearest codes. It looks for
partners in the cells nearest to it, in ascending order of the summed
distances, as many as the target recall needs on a sample. Whatever is found
there is verified by exact cosine.

Equal vectors count once. Full cells are cut into tiles, so no task ever holds
a whole cell, and tiles report sums and one link per vector, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.scratch import Scratch

#: Vectors that codebooks and the number of visited cells are fitted on at most.
SAMPLE_ROWS = 10_000
#: Vectors of a cell in one tile, on average at most.
TILE = 512
#: Vectors that one cell of the grid should hold on average, and codes for each half at most.
CELL_ROWS = 64
MAX_CODES = 256


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(x: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (x**2).sum(axis=1)[:, None] - 2 * x @ codes.T + (codes**2).sum(axis=1)


def _codebook(x: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """Distinct k-means centres."""
    if not x.shape[1]:
        return x[:1]
    codes = x[rng.choice(len(x), min(size, len(x)), replace=False)]
    for _ in range(12):
        nearest = _distances(x, codes).argmin(axis=1)
        n = np.bincount(nearest, minlength=len(codes))
        sums = np.zeros_like(codes)
        np.add.at(sums, nearest, x)
        codes = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], codes)
    return np.unique(codes.round(9), axis=0)


@dataclass
class MultiIndex:
    """Codebooks of both halves, and how many cells a search visits."""

    first: np.ndarray
    second: np.ndarray
    visits: int = 1

    @classmethod
    def single(cls, length: int) -> MultiIndex:
        """One cell for all vectors of a length."""
        return cls(np.zeros((1, length // 2)), np.zeros((1, length - length // 2)))

    def _halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        middle = self.first.shape[1]
        return _distances(x[:, :middle], self.first), _distances(x[:, middle:], self.second)

    def home(self, x: np.ndarray) -> np.ndarray:
        """The cell that stores each vector."""
        a, b = self._halves(x)
        return a.argmin(axis=1) * len(self.second) + b.argmin(axis=1)

    def nearest(self, x: np.ndarray, visits: int) -> np.ndarray:
        """The ``visits`` nearest cells of each vector, nearest first.

        The k-th nearest cell has the i-th and j-th nearest codes with
        i * j <= k, so only these pairs are merged.
        """
        a, b = self._halves(x)
        near_a, near_b = np.argsort(a, axis=1)[:, :visits], np.argsort(b, axis=1)[:, :visits]
        i, j = np.nonzero(np.outer(np.arange(1, near_a.shape[1] + 1), np.arange(1, near_b.shape[1] + 1)) <= visits)
        sums = np.take_along_axis(a, near_a, 1)[:, i] + np.take_along_axis(b, near_b, 1)[:, j]
        order = np.argsort(sums, axis=1, kind="stable")[:, :visits]
        return np.take_along_axis(near_a[:, i] * len(self.second) + near_b[:, j], order, 1)

    def rank(self, x: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """How many other cells are as near to each vector as its cell in ``cells``, or nearer."""
        a, b = self._halves(x)
        row = np.arange(len(x))
        own = a[row, cells // len(self.second)] + b[row, cells % len(self.second)]
        return sum(((code[:, None] + b) <= own[:, None]).sum(axis=1) for code in a.T) - 1


def fit_index(sample: np.ndarray, n_vectors: int, min_cosine: float, recall: float) -> MultiIndex:
    """Codebooks for ``n_vectors`` vectors, and the visits that find ``recall`` of the partners.

    The partners are the sample's own and, so that rare ones count too, made-up
    ones at random angles up to the widest that is allowed.
    """
    rng = np.random.default_rng(3)
    x = unit(sample)
    middle = x.shape[1] // 2
    size = int(np.clip(np.sqrt(n_vectors / CELL_ROWS), 1, MAX_CODES))
    index = MultiIndex(_codebook(x[:, :middle], size, rng), _codebook(x[:, middle:], size, rng))
    queries = x[:1000]
    a, b = np.nonzero(queries @ x.T >= min_cosine)
    real = (a != b).nonzero()[0][:5000]
    noise = rng.normal(size=queries.shape)
    noise = unit(noise - (noise * queries).sum(axis=1, keepdims=True) * queries)
    cosine = rng.uniform(min_cosine, 1, (len(queries), 1))
    made = queries * cosine + noise * np.sqrt(1 - cosine**2)
    homes = [(queries[a[real]], index.home(x[b[real]])), (queries, index.home(made))]
    for asked, home in homes:
        if len(asked):
            index.visits = max(index.visits, int(np.quantile(index.rank(asked, home), recall, method="higher")) + 1)
    return index


def _compare(min_cosine: float):
    """Per pair of tiles, each linked vector's number of partners and the smallest vector it reaches there."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top = np.iinfo(np.int64).max
        for frame in frames:
            found = []
            for row in frame.itertuples(index=False):
                a, b = (np.stack(v) for v in (row.asking, row.stored))
                ids_a, ids_b = row.asking_ids, row.stored_ids
                near = (unit(a) @ unit(b).T >= min_cosine) & (ids_a[:, None] > ids_b)
                low_a, low_b = ids_a.copy(), ids_b.copy()
                while near.any():
                    next_b = np.minimum(low_b, np.where(near, low_a[:, None], top).min(axis=0))
                    next_a = np.minimum(low_a, np.where(near, next_b, top).min(axis=1))
                    if (next_a == low_a).all() and (next_b == low_b).all():
                        break
                    low_a, low_b = next_a, next_b
                for ids, links, low in ((ids_a, near @ row.stored_copies, low_a), (ids_b, row.asking_copies @ near, low_b)):
                    found.append(np.stack([ids, links, low])[:, links > 0])
            node, links, low = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
            yield pd.DataFrame({"node": node, "links": links, "low": low})

    return compare


def _tiles(rows: DataFrame, name: str) -> DataFrame:
    """Rows of each cell, gathered in bounded tiles."""
    sizes = rows.groupBy("cell").agg(F.count("*").alias("size"))
    part = F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / TILE))
    members = F.struct("node", "copies", "vector")
    tiles = rows.join(sizes, "cell").groupBy("cell", part.alias("part")).agg(F.collect_list(members).alias("m"))
    return tiles.select(
        "cell", F.col("m.vector").alias(name), F.col("m.node").alias(f"{name}_ids"), F.col("m.copies").alias(f"{name}_copies")
    )


def link_similar_vectors(vectors: DataFrame, min_cosine: float = 0.9, recall: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links`` (vectors of at least ``min_cosine``) and ``component_id`` (smallest id reachable).

    ``vectors`` has ``vec_id`` and ``embedding``. Null and zero vectors and those
    with null or non-finite components link with nothing; the others link
    within their length. Other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "vectors")
    own = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    number = F.lit(float("inf"))
    whole = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < number)) & F.exists("vector", lambda v: v != 0)
    distinct = scratch.write(own.where(whole).groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    # Fewer vectors of one length than two codes for each half are worth share one cell.
    many = distinct.groupBy(F.size("vector").alias("length")).count().where(F.col("count") >= 4 * CELL_ROWS).collect()
    indexes = {}
    for length, n_vectors in many:
        sample = distinct.where(F.size("vector") == length).orderBy(F.xxhash64("node")).limit(SAMPLE_ROWS).select("vector").collect()
        indexes[length] = fit_index(np.array([row.vector for row in sample]), n_vectors, min_cosine, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column("vector")).to_numpy()
            for length in np.unique(lengths).tolist():
                rows, index = batch.filter(pa.array(lengths == length)), indexes.get(length, MultiIndex.single(length))
                # A search for v cells merges about v * log(v) pairs of codes for each vector.
                step = max(1, min(1024, (1 << 21) // (index.visits * index.visits.bit_length())))
                for part in (rows.slice(i, step) for i in range(0, rows.num_rows, step)):
                    x = unit(part.column("vector").flatten().to_numpy().reshape(part.num_rows, -1))
                    visited = pa.array(list(index.nearest(x, index.visits) + (length << 32)), pa.list_(pa.int64()))
                    columns = [*part.columns, pa.array(index.home(x) + (length << 32)), visited]
                    yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "cell", "visited"])

    schema = "vector array<double>, node long, copies long, cell long, visited array<long>"
    placed = scratch.write(distinct.mapInArrow(place, schema))
    stored = _tiles(placed.drop("visited"), "stored")
    asking = _tiles(placed.select("node", "copies", "vector", F.explode("visited").alias("cell")), "asking")
    links = scratch.write(asking.join(stored, "cell").drop("cell").mapInPandas(_compare(min_cosine), "node long, links long, low long"))
    groups = connected_components(links.select("node", "low"), scratch)
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    named = (
        distinct.join(counted, "node", "left")
        .join(groups, "node", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "node").alias("component_id"),
        )
    )
    return own.join(named, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
