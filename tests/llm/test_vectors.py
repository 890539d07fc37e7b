"""Centroid clusters and hard negatives against brute-force versions on made-up vectors."""

import math
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.centroid_clusters import cluster_vectors
from riskloom.llm.hard_negatives import mine_hard_negatives
from riskloom.llm.queries import centroid_clusters

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string"


def made_up_vectors(n: int, length: int = 64) -> list[tuple]:
    """Invented vectors around a few centres, with copies and odd rows."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, length))
    x = (centres[rng.integers(0, 12, n)] + rng.normal(scale=0.5, size=(n, length))).astype(np.float32)
    x[n // 2 : n // 2 + n // 8] = x[0]
    rows = [(i, v.tolist(), int(rng.integers(0, 4)), "x") for i, v in enumerate(x)]
    odd = [None, [], [1.0], [0.0] * length, [math.nan] * length, [None] * length, [math.inf] + [1.0] * (length - 1), [1e30] * length]
    rows += [(n + i, v, 1, "x") for i, v in enumerate(odd)]
    return rows + [(n + 20, x[3].tolist(), None, "x"), (None, x[4].tolist(), 2, "x"), rows[7], rows[7]]


def whole(v: list | None, scale: int) -> list[int] | None:
    if v is None or any(c is None or not math.isfinite(c) for c in v):
        return None
    return [min(max(math.floor(scale * c), -(1 << 26)), 1 << 26) for c in v]


def clusters_by_hand(rows: list[tuple]) -> list[tuple]:
    kept = [(i, whole(v, 64)) for i, v, *_ in rows if v is not None and len(v) == 64 and whole(v, 64)]
    first = sorted(kept, key=lambda r: (r[0] is None, sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:16]
    x, centroids = np.array([v for _, v in kept], object), [np.array(v, object) for _, v in first]
    for turn in range(4):
        away = np.stack([((x - c) ** 2).sum(axis=1) for c in centroids], axis=1)
        own = np.array([min(range(len(centroids)), key=lambda c: (d[c], c)) for d in away])
        if turn < 3:
            centroids = [np.array([sum(col) // (own == c).sum() for col in x[own == c].T], object) if (own == c).any() else v for c, v in enumerate(centroids)]
    distance = [int(d[c]) for d, c in zip(away, own, strict=True)]
    per_cluster = [sum(d for d, o in zip(distance, own, strict=True) if o == c) for c in range(len(centroids))]
    return [(i, int(c), d, per_cluster[c], sum(distance), [int(v) for v in centroids[c]]) for (i, _), c, d in zip(kept, own, distance, strict=True)]


def ordered(rows: list) -> list:
    return sorted(map(tuple, rows), key=lambda r: tuple((v is None, v) for v in r))


def test_clusters_match_brute_force(spark):
    rows = made_up_vectors(400)
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert ordered(got) == ordered(clusters_by_hand(rows))


def test_few_and_no_vectors(spark):
    few = cluster_vectors(spark.createDataFrame(made_up_vectors(400)[:3], SCHEMA))
    assert sorted((r.vec_id, r.distance) for r in few.collect()) == [(0, 0), (1, 0), (2, 0)]
    empty = spark.createDataFrame([], SCHEMA)
    assert cluster_vectors(empty).count() == 0
    assert mine_hard_negatives(empty, F.lit(True)).count() == 0


def negatives_by_hand(rows: list[tuple], every: int) -> list[tuple]:
    length = max(len(v) for _, v, *_ in rows if v)
    kept = {}
    for i, v, label, _ in rows:
        x = whole(v, 256)
        if i is not None and label is not None and x is not None:
            kept.setdefault(i, (label, x + [0] * (length - len(x))))
    out = []
    for i, (label, x) in kept.items():
        if i % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(x, y, strict=True)), j, other) for j, (other, y) in kept.items() if j != i)
        for score, j, _ in [s for s in scores if s[2] == label][:5]:
            hard = [s for s in scores if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score]
            out += [(i, j, rank, k, -score, -other) for rank, (other, k, _) in enumerate(hard[:10], 1)]
    return out


@pytest.mark.parametrize(("leaf", "tile", "block"), [(4096, 4096, 512), (40, 16, 4)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, leaf, tile, block):
    for name, value in {"LEAF_ROWS": leaf, "TILE": tile, "BLOCK": block}.items():
        monkeypatch.setattr(f"riskloom.llm.hard_negatives.{name}", value)
    rows = made_up_vectors(500, 12)
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    assert ordered(got) == ordered(negatives_by_hand(rows, 20))
    assert len(got) > 500


def test_query_covers_all_vectors(spark, small_dir):
    rows = [(r.vec_id, r.embedding, r.label, "") for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()]
    by_hand = [(*r[:5], sha256(",".join(map(str, r[5])).encode()).hexdigest()) for r in clusters_by_hand(rows)]
    assert ordered(centroid_clusters(spark, small_dir).collect()) == ordered(by_hand)
