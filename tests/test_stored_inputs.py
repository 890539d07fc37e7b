"""Results don't depend on how tables are laid out, named or spread."""

import random

from pyspark.sql import functions as F

from riskloom.operators.evaluation import Evaluation, approx_auc
from riskloom.plans import jobs
from riskloom.plans.modeling import LoanModel
from riskloom.plans.storage import input_fingerprint, load_prepared, stored_or_prepared
from riskloom.plans.training import evaluate_scores
from riskloom.session import job_root
from riskloom.sources import tables


def test_streams_read_tables_stored_as_folders(spark, small_dir, tmp_path):
    scores = tables.model_scores(spark, small_dir)
    runs = [r.run_id for r in scores.select("run_id").distinct().orderBy("run_id").limit(3).collect()]
    names = dict(zip(runs, ["007", "12", "run"], strict=True))
    renamed = scores.where(F.col("run_id").isin(runs)).replace(names, subset=["run_id"])
    renamed.repartition(3).write.parquet(f"{tmp_path}/model_scores.parquet")
    got = {r.run_id: (r.positives, round(r.roc_auc, 12)) for r in jobs.stream_run_auc(spark, str(tmp_path)).collect()}
    want = {r.run_id: (r.positives, round(r.roc_auc, 12)) for r in Evaluation(renamed).roc_auc().collect()}
    assert got == want and set(got) == {"007", "12", "run"}


def test_approximate_auc_of_skewed_and_tied_runs(spark):
    rng = random.Random(4)
    rows = []
    for i in range(4000):
        bad = int(rng.random() < 0.05)
        rows += [
            ("far score", i, bad, 1e9 if i == 0 else 1e-6 * (bad + rng.random() / 2)),
            ("ties", i, bad, round(rng.random() * (1 + bad), 1)),
            ("one value", i, bad, 0.5),
            ("tiny", i, bad, rng.random() ** (20 - 5 * bad)),
        ]
    scores = spark.createDataFrame(rows, "run_id string, loan_id long, y_true int, y_proba double")
    exact = {r.run_id: r.roc_auc for r in Evaluation(scores).roc_auc().collect()}
    found = {r.run_id: r.approx_auc for r in approx_auc(scores).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[run] - exact[run]) <= 0.002 for run in exact), (found, exact)


def test_every_test_row_counts(spark):
    rows = [("a", 1, 0.9), ("a", 1, 0.9), ("b", 0, 0.9), ("c", 0, 0.1)]
    found = evaluate_scores(spark.createDataFrame(rows, "row_id string, defaulted int, score double"), "run", optimal=False).first()
    assert found.precision == 2 / 3 and found.accuracy == 0.75


def test_fingerprint_sees_where_nulls_stand(spark):
    schema = "age long, income long"
    assert input_fingerprint(spark.createDataFrame([(5, None)], schema)) != input_fingerprint(spark.createDataFrame([(None, 5)], schema))


def test_columns_that_pass_through_scoring_stay_as_they_are(spark, small_dir):
    stored = stored_or_prepared(spark, small_dir)
    model = LoanModel("linear", stored.features, stored.levels, stored.scaler)
    raw = tables.loan_records(spark, small_dir).limit(5).withColumn("file_name", F.lit(" Landing/Batch-A.csv"))
    assert {r.file_name for r in model.prepare_raw(raw, keep=["file_name"]).collect()} == {" Landing/Batch-A.csv"}


def test_loading_splits_leaves_the_stored_files(spark, small_dir):
    path = stored_or_prepared(spark, small_dir).path
    before = sorted(load_prepared(spark, path).rows.inputFiles())
    assert jobs.load_splits(spark, small_dir).count() > 0
    assert sorted(load_prepared(spark, path).rows.inputFiles()) == before


def test_output_folder_of_a_uri_ignores_the_working_directory(spark, tmp_path, monkeypatch):
    before = job_root(spark, "hdfs://store/loans")
    monkeypatch.chdir(tmp_path)
    assert job_root(spark, "hdfs://store/loans/") == before
