import pytest
from pyspark.sql import functions as F

from riskloom.operators.scaling import apply_scaler, fit_scaler
from riskloom.operators.split import split_counts, stratified_split


def test_split_counts_largest_remainder():
    assert split_counts({0: 8, 1: 3}) == {0: 6, 1: 2}
    assert split_counts({0: 10, 1: 5}) == {0: 8, 1: 4}


def test_split_needs_two_rows_per_class():
    with pytest.raises(ValueError):
        split_counts({0: 10, 1: 1})


def _rows(spark, n0, n1):
    rows = [(f"id{i}", i * 0.5, 0) for i in range(n0)] + [(f"p{i}", i * 0.25, 1) for i in range(n1)]
    return spark.createDataFrame(rows, "row_id string, x double, y int")


def test_split_is_exact_and_stable_under_repartitioning(spark):
    df = _rows(spark, 900, 113).cache()
    quota = split_counts({0: 900, 1: 113})
    a = stratified_split(df, "y", "row_id", max_boundary_rows=7)
    counts = {(r["y"], r["split"]): r["count"] for r in a.groupBy("y", "split").count().collect()}
    assert counts[(0, "train")] == quota[0] and counts[(1, "train")] == quota[1]
    assert counts[(0, "test")] + counts[(1, "test")] == 203
    b = stratified_split(df.repartition(7), "y", "row_id", max_boundary_rows=7)
    a_map = {r["row_id"]: r["split"] for r in a.collect()}
    b_map = {r["row_id"]: r["split"] for r in b.collect()}
    assert a_map == b_map and len(a_map) == 1013


def test_split_seed_changes_membership_not_counts(spark):
    df = _rows(spark, 50, 20).cache()
    a = {r["row_id"]: r["split"] for r in stratified_split(df, "y", "row_id", seed=1).collect()}
    b = {r["row_id"]: r["split"] for r in stratified_split(df, "y", "row_id", seed=2).collect()}
    assert a != b
    assert sum(v == "test" for v in a.values()) == sum(v == "test" for v in b.values()) == 14


def test_scaler_ignores_nulls_and_uses_training_rows_only(spark):
    df = spark.createDataFrame(
        [("a", "train", 1.0, 7.0), ("b", "train", 3.0, 7.0), ("c", "train", None, 7.0), ("d", "test", 5.0, 9.0)],
        "row_id string, split string, x double, c double",
    )
    stats = fit_scaler(df.where(F.col("split") == "train"), ["x", "c"])
    assert stats.mean["x"] == 2.0 and stats.scale["x"] == 1.0 and stats.count["x"] == 2
    assert stats.mean["c"] == 7.0 and stats.scale["c"] == 1.0
    out = {r["row_id"]: (r["x"], r["c"]) for r in apply_scaler(df, stats).collect()}
    assert out == {"a": (-1.0, 0.0), "b": (1.0, 0.0), "c": (None, 0.0), "d": (3.0, 2.0)}
