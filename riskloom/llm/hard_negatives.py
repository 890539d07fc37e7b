"""Hard negatives for contrastive training, found through a tree of split points (GNAT).

Every node of the tree has a few split points, and a vector belongs to the
child of its nearest one. For each pair of a split point and a child the tree
knows the range of distances between them. A search for inner products in a
window asks for vectors in a ring around the anchor; a child whose ranges
don't meet the ring is left out, and the leaves that remain are searched
exactly. The tree is fitted on a sample; its ranges cover all rows.

Leaves are cut into tiles and anchors into blocks of bounded size, and each
tile reports the best few rows of each anchor, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.centroid_clusters import spread_out, squared
from riskloom.llm.scratch import Scratch
from riskloom.llm.vectors import finite, lists, matrix, whole_numbers

#: Vectors that the tree's split points are chosen from at most.
SAMPLE_ROWS = 10_000
#: Children of a node, and vectors that a leaf should hold on average.
CHILDREN = 8
LEAF_ROWS = 4096
#: Vectors in one tile of a leaf, and anchors in one block, on average at most.
TILE = 4096
BLOCK = 512


@dataclass
class Node:
    """Split points, and for each child a further node or the number of a leaf."""

    points: np.ndarray
    children: list[Node | int] = field(default_factory=list)
    #: Distances from each split point (rows) to the vectors of each child (columns).
    low: np.ndarray | None = None
    high: np.ndarray | None = None
    #: Lengths of the vectors of each child.
    shortest: np.ndarray | None = None
    longest: np.ndarray | None = None

    def forget_ranges(self) -> None:
        n = len(self.points)
        self.low, self.high = np.full((n, n), np.inf), np.full((n, n), -np.inf)
        self.shortest, self.longest = np.full(n, np.inf), np.full(n, -np.inf)

    def distances(self, x: np.ndarray) -> np.ndarray:
        return np.sqrt(np.stack([squared(x, p) for p in self.points], axis=1))


class SplitTree:
    """A tree of split points whose leaves are numbered from 0."""

    def __init__(self, sample: np.ndarray, n_vectors: int):
        self.nodes: list[Node] = []
        self.leaves = 0
        self.root = self._grow(sample, n_vectors)

    def _grow(self, sample: np.ndarray, n_vectors: float) -> Node | int:
        points = spread_out(sample[: 4 * CHILDREN], CHILDREN) if n_vectors > LEAF_ROWS else sample[:0]
        if len(points) < 2:
            self.leaves += 1
            return self.leaves - 1
        node = Node(points)
        node.forget_ranges()
        self.nodes.append(node)
        own = node.distances(sample).argmin(axis=1)
        node.children = [self._grow(sample[own == j], n_vectors * (own == j).mean()) for j in range(len(points))]
        return node

    def place(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each vector; widens the ranges on the way to it."""
        leaf = np.zeros(len(x), np.int64)
        waiting = [(self.root, np.arange(len(x)))]
        while waiting:
            node, rows = waiting.pop()
            if not isinstance(node, Node):
                leaf[rows] = node
                continue
            away, size = node.distances(x[rows]), np.sqrt(squared(x[rows], 0))
            own = away.argmin(axis=1)
            for j in np.unique(own):
                mine = own == j
                node.low[:, j] = np.minimum(node.low[:, j], away[mine].min(axis=0))
                node.high[:, j] = np.maximum(node.high[:, j], away[mine].max(axis=0))
                node.shortest[j], node.longest[j] = min(node.shortest[j], size[mine].min()), max(node.longest[j], size[mine].max())
                waiting.append((node.children[j], rows[mine]))
        return leaf

    @property
    def ranges(self) -> np.ndarray:
        """All ranges as one array of lower bounds; upper bounds have a minus sign."""
        parts = [part.ravel() for n in self.nodes for part in (n.low, -n.high, n.shortest, -n.longest)]
        return np.concatenate(parts) if parts else np.zeros(0)

    @ranges.setter
    def ranges(self, values: np.ndarray) -> None:
        for n in self.nodes:
            size = len(n.points)
            low, high, shortest, longest, values = np.split(values, np.cumsum([size * size, size * size, size, size]))
            n.low, n.high, n.shortest, n.longest = low.reshape(size, size), -high.reshape(size, size), shortest, -longest

    def search(self, x: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row of ``x`` and a leaf that may hold vectors whose product with it lies in its window."""
        found = []
        waiting = [(self.root, np.flatnonzero(lowest <= highest))]
        while waiting:
            node, rows = waiting.pop()
            if not isinstance(node, Node):
                found.append((rows, np.full(len(rows), node)))
                continue
            away, own = node.distances(x[rows]), squared(x[rows], 0).astype(float)
            for j, child in enumerate(node.children):
                if not np.isfinite(node.shortest[j]):
                    continue
                # |a - x|^2 = |a|^2 + |x|^2 - 2 a.x turns the window into a ring; a little slack covers rounding.
                slack = 1e-9 * (own + node.longest[j] ** 2) + 1
                outer = own + node.longest[j] ** 2 - 2 * lowest[rows] + slack
                inner = own + node.shortest[j] ** 2 - 2 * highest[rows] - slack
                nearest = np.maximum(node.low[:, j] - away, away - node.high[:, j]).max(axis=1) - 1e-3
                farthest = (away + node.high[:, j]).min(axis=1) + 1e-3
                meets = (outer >= np.maximum(nearest, 0) ** 2) & (inner <= farthest**2)
                waiting.append((child, rows[meets]))
        return tuple(np.concatenate(side).astype(np.int64) for side in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; floating point is exact, and faster, while sums stay below 2**53."""
    if a.shape[1] * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _best(score: np.ndarray, allowed: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``size`` highest allowed scores; of equal ones the first columns."""
    if score.shape[1] > size:
        # Only scores from the last place on need sorting.
        last = np.partition(np.where(allowed, score, np.iinfo(np.int64).min), -size, axis=1)[:, -size, None]
        allowed = allowed & (score >= last)
    rows, columns = np.nonzero(allowed)
    order = np.lexsort((columns, -score[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < size], columns[place < size]


def _compare(width: int, size: int, windows: bool):
    """Per tile and block, each anchor's best rows of its own label or, with ``windows``, of other labels in each window."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for row in frame.itertuples(index=False):
                anchors, others = (np.stack(v).astype(np.int64).reshape(-1, width) for v in (row.anchors, row.vectors))
                order = np.argsort(row.ids, kind="stable")
                ids, score = row.ids[order], _products(anchors, others[order])
                same = row.anchor_labels[:, None] == row.labels[order]
                if not windows:
                    at, column = _best(score, same & (row.anchor_ids[:, None] != ids), size)
                    found.append((row.anchor_ids[at], np.zeros(len(at), np.int64), ids[column], score[at, column]))
                    continue
                for place in range(max(map(len, row.lows))):
                    asked = np.array([i for i, lows in enumerate(row.lows) if len(lows) > place])
                    low, high = (np.array([side[i][place] for i in asked])[:, None] for side in (row.lows, row.highs))
                    own = score[asked]
                    at, column = _best(own, ~same[asked] & (own >= low) & (own <= high), size)
                    found.append((row.anchor_ids[asked[at]], np.full(len(at), place), ids[column], own[at, column]))
            columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 4
            yield pd.DataFrame(dict(zip(["anchor_id", "place", "vec_id", "score"], columns, strict=True)))

    return compare


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90)
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that are similar, but not too similar.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``. Components become
    ``floor(scale * x)`` and scores are inner products; higher ones come first,
    ties by smaller ``vec_id``. Positives share the anchor's label. Negatives
    have another label and ``window`` percent of the positive's score. Fewer
    rows than asked for are all returned.

    Rows without an id or label, and those whose vector is null or has null or
    non-finite components, take no part. Of rows that share an id, the first by
    label and vector counts. A shorter vector counts as if it ended in zeros.
    Other columns are ignored.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    scratch = Scratch(vectors.sparkSession, "negatives")
    own = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite("embedding")).select(
        F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), "embedding").alias("row"), is_anchor.alias("is_anchor")
    )
    own = scratch.write(own.groupBy("vec_id").agg(F.min("row").alias("row"), F.max("is_anchor").alias("is_anchor")).select("vec_id", "row.*", "is_anchor"))
    n_vectors, width = own.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    sample = own.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("embedding").toArrow()["embedding"].combine_chunks()
    tree = SplitTree(whole_numbers(matrix(sample, width), scale), n_vectors)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_numbers(matrix(batch.column("embedding"), width), scale)
            kept = [batch.column(name) for name in ("vec_id", "label", "is_anchor")]
            yield pa.RecordBatch.from_arrays([*kept, lists(x.astype(np.int32)), pa.array(tree.place(x))], ["vec_id", "label", "is_anchor", "vector", "leaf"])

    def widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree.place(matrix(batch.column("vector"), width).astype(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(tree.ranges))), pa.array(tree.ranges)], ["at", "low"])

    rows = scratch.write(own.mapInArrow(place, "vec_id long, label long, is_anchor boolean, vector array<int>, leaf long"))
    scratch.drop(own)
    ranges = np.full(len(tree.ranges), np.inf)
    for row in rows.mapInArrow(widen, "at long, low double").groupBy("at").agg(F.min("low").alias("low")).collect():
        ranges[row["at"]] = row.low
    tree.ranges = ranges

    part = F.pmod(F.xxhash64("vec_id"), "parts")
    parts = rows.groupBy("leaf").agg(F.ceil(F.count("*") / TILE).alias("parts"))
    tiles = scratch.write(
        rows.join(parts, "leaf")
        .groupBy("leaf", part.alias("part"))
        .agg(F.collect_list(F.struct("vec_id", "label", "vector")).alias("m"))
        .select("leaf", "part", F.col("m.vec_id").alias("ids"), F.col("m.label").alias("labels"), F.col("m.vector").alias("vectors"))
    )
    names = tiles.select("leaf", "part")
    blocks = max(1, -(-rows.where("is_anchor").count() // BLOCK))

    def visited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("vector"), width).astype(np.int64)
            at, leaf = tree.search(x, *(batch.column(name).to_numpy() for name in ("lowest", "highest")))
            kept = batch.select(["vec_id", "label", "vector", "lows", "highs"]).take(pa.array(at))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(leaf)], [*kept.schema.names, "leaf"])

    def reachable(asking: DataFrame, lowest: Column, highest: Column) -> DataFrame:
        """``asking`` once for each leaf that may hold products from ``lowest`` to ``highest``."""
        bounded = asking.select("vec_id", "label", "vector", "lows", "highs", lowest.cast("double").alias("lowest"), highest.cast("double").alias("highest"))
        return bounded.mapInArrow(visited, "vec_id long, label long, vector array<int>, lows array<long>, highs array<long>, leaf long")

    def best(asking: DataFrame, size: int, windows: bool) -> DataFrame:
        """The best rows for each anchor, or for each of its windows, in the leaves named beside it."""
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
        grouped = (
            asking.join(names, "leaf")
            .groupBy("leaf", "part", block.alias("block"))
            .agg(F.collect_list(F.struct("vec_id", "label", "vector", "lows", "highs")).alias("a"))
        )
        asked = {"anchor_ids": "a.vec_id", "anchor_labels": "a.label", "anchors": "a.vector", "lows": "a.lows", "highs": "a.highs"}
        pairs = grouped.select("leaf", "part", *[F.col(path).alias(name) for name, path in asked.items()]).join(tiles, ["leaf", "part"])
        scored = pairs.drop("leaf", "part").mapInPandas(_compare(width, size, windows), "anchor_id long, place long, vec_id long, score long")
        order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
        return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)

    nothing, infinity = F.array().cast("array<long>"), F.lit(float("inf"))
    anchors = rows.where("is_anchor").select("vec_id", "label", "vector", nothing.alias("lows"), nothing.alias("highs"), "leaf")
    # The last of the best products within an anchor's own leaf bounds what other leaves must offer.
    last = best(anchors, positives, False).where(F.col("rank") == positives).select(F.col("anchor_id").alias("vec_id"), F.col("score").alias("last"))
    reached = reachable(anchors.join(last, "vec_id", "left"), F.coalesce("last", -infinity), infinity)
    chosen = scratch.write(best(reached, positives, False))

    low, high = (F.col("score") * share / 100 for share in window)
    limits = F.struct("rank", F.ceil(low).alias("low"), F.floor(high).alias("high"))
    # Products below zero have no window; they come last, so the places of the others stay.
    near = chosen.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(limits)).alias("p"))
    asking = anchors.drop("lows", "highs").join(near, "vec_id").select("*", F.col("p.low").alias("lows"), F.col("p.high").alias("highs"))
    found = best(reachable(asking, F.array_min("lows"), F.array_max("highs")), negatives, True)
    beside = chosen.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(beside, ["anchor_id", "place"]).select(
        "anchor_id",
        "positive_id",
        F.col("rank").cast("int").alias("rank"),
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
