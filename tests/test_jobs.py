"""Laws of the end-to-end jobs on the small test tables."""

import math

import pytest
from pyspark.sql import functions as F

from riskloom.operators.split import split_counts
from riskloom.plans import jobs, storage, training


@pytest.fixture(scope="module")
def stored(spark, small_dir):
    return storage.stored_for_training(spark, small_dir)


def test_split_counts_follow_the_rule(spark, small_dir, stored):
    kept = jobs.drop_duplicate_rows(spark, small_dir)
    per_class = {r["defaulted"]: r["count"] for r in kept.groupBy("defaulted").count().collect()}
    quota = split_counts(per_class)
    got = {(r["split"], r["defaulted"]): r["rows"] for r in jobs.write_splits(spark, small_dir).collect()}
    for c, n in per_class.items():
        assert got[("train", c)] == quota[c] and got[("test", c)] == n - quota[c]
    n = sum(per_class.values())
    assert got[("test", 0)] + got[("test", 1)] == math.ceil(0.2 * n)


def test_training_features_are_standardised(stored):
    stats = stored.train().agg(
        *[F.avg(f).alias(f"m_{i}") for i, f in enumerate(stored.features)],
        *[F.stddev_pop(f).alias(f"s_{i}") for i, f in enumerate(stored.features)],
    ).collect()[0]
    for i in range(len(stored.features)):
        assert abs(stats[f"m_{i}"]) < 1e-9
        assert stats[f"s_{i}"] == pytest.approx(1.0, abs=1e-9) or stats[f"s_{i}"] == pytest.approx(0.0, abs=1e-12)


def test_rows_match_after_storage_round_trip(spark, small_dir, stored):
    again = storage.load_prepared(spark, stored.path)
    a = sorted(tuple(r) for r in stored.rows.collect())
    b = sorted(tuple(r) for r in again.rows.collect())
    assert a == b and len(stored.features) == 24


def test_saved_model_scores_equal_after_reload(spark, small_dir):
    rows = jobs.save_model(spark, small_dir).collect()
    assert rows and all(r["score"] == r["reloaded_score"] for r in rows)


def test_linear_training_records_a_summary(spark, small_dir, stored):
    row = jobs.train_lda(spark, small_dir).collect()[0]
    assert row["model_name"] == "LinearDiscriminantAnalysis" and row["threshold"] == 0.5
    assert 0.5 < row["roc_auc"] <= 1.0
    from riskloom.sources.runstore import read_summary
    from riskloom.session import job_root

    summary = read_summary(spark, f"{job_root(spark, small_dir)}/tracker/summary")
    assert summary.where(F.col("run_id") == row["run_id"]).count() == 1


def test_forest_scores_are_probabilities_and_repeatable(stored):
    a = training.fit_random_forest(stored).test_scores
    b = training.fit_random_forest(stored).test_scores
    sa = {r["row_id"]: r["score"] for r in a.collect()}
    sb = {r["row_id"]: r["score"] for r in b.collect()}
    assert sa == sb and all(0.0 <= v <= 1.0 for v in sa.values())


def test_predict_label_is_strict_at_half(spark, small_dir):
    rows = jobs.predict_label(spark, small_dir).collect()
    assert all((r["predicted"] == 1) == (r["score"] > 0.5) for r in rows if r["score"] is not None)


def test_reruns_leave_one_complete_copy(spark, small_dir):
    first = sorted(tuple(r) for r in jobs.ingest_loan_csv(spark, small_dir).collect())
    second = sorted(tuple(r) for r in jobs.ingest_loan_csv(spark, small_dir).collect())
    assert first == second and len(first) == len({(r[0], r[1]) for r in first})
    a = jobs.preprocess_loans(spark, small_dir).count()
    b = jobs.preprocess_loans(spark, small_dir)
    assert b.count() == a == b.select("row_id", "split").distinct().count()
