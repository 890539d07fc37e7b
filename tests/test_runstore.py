from datetime import datetime

from riskloom.operators.tracking import SUMMARY_COLUMNS
from riskloom.sources import runstore

SCHEMA = (
    "model_name string, run_id string, threshold_method string, threshold double, roc_auc double, accuracy double, "
    "precision double, recall double, f1 double, end_time timestamp"
)


def _summary(spark, *runs):
    metrics = ("default", 0.5, 0.7, 0.6, 0.2, 0.5, 0.3)
    return spark.createDataFrame([(model, run, *metrics, datetime(2026, 1, day)) for model, run, day in runs], SCHEMA)


def test_summary_upsert_replaces_only_named_models(spark, tmp_path):
    path = str(tmp_path / "summary")
    runstore.upsert_summary(spark, _summary(spark, ("A", "007", 1), ("B", "r2", 1)), path)
    runstore.upsert_summary(spark, _summary(spark, ("A", "r3", 2)), path)
    got = {r["model_name"]: r["run_id"] for r in runstore.read_summary(spark, path).collect()}
    assert got == {"A": "r3", "B": "r2"}
    assert runstore.read_summary(spark, path).columns == SUMMARY_COLUMNS


def test_summary_of_an_older_run_replaces_nothing(spark, tmp_path):
    path = str(tmp_path / "summary")
    runstore.upsert_summary(spark, _summary(spark, ("A", "newer", 5)), path)
    runstore.upsert_summary(spark, _summary(spark, ("A", "older", 3), ("B", "first", 3)), path)
    assert {r["model_name"]: r["run_id"] for r in runstore.read_summary(spark, path).collect()} == {"A": "newer", "B": "first"}


def test_of_two_runs_that_end_together_the_larger_id_stays(spark, tmp_path):
    path = str(tmp_path / "summary")
    for run in ("r2", "r1", "r3", "r1"):
        runstore.upsert_summary(spark, _summary(spark, ("A", run, 5)), path)
    assert [r["run_id"] for r in runstore.read_summary(spark, path).collect()] == ["r3"]


def test_append_new_never_repeats_keys(spark, tmp_path):
    path = str(tmp_path / "params")
    schema = "run_id string, param_key string, param_value string"
    first = spark.createDataFrame([("r1", "C", "0.0001"), ("r1", "penalty", "l2")], schema)
    runstore.append_new(spark, first, path, ["run_id", "param_key"])
    again = spark.createDataFrame([("r1", "C", "0.0001"), ("r2", "C", "0.001")], schema)
    runstore.append_new(spark, again, path, ["run_id", "param_key"])
    rows = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert rows == [("r1", "C", "0.0001"), ("r1", "penalty", "l2"), ("r2", "C", "0.001")]
