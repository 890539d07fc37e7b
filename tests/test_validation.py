"""Splits by time and by folds, tuning, monthly measures and retraining."""

import numpy as np
import pandas as pd
import pytest
from riskloom.operators.models import linear
from riskloom.operators.monthly import monthly_performance
from riskloom.operators.split import deal_folds
from riskloom.plans import jobs, retraining
from riskloom.sources import tables
from tests.reference import assert_same


def made_up_loans(spark, n: int = 600):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(n, 3)) * [1, 5, 0.1] + [0, 9, 2]
    y = (x[:, 0] + x[:, 1] / 5 + rng.normal(size=n) > 2.5).astype(int)
    rows = [(*map(float, r), int(t)) for r, t in zip(x, y, strict=True)]
    return spark.createDataFrame([*rows, *rows[:40], (None, 1.0, 1.0, 1)], "a double, b double, c double, y int")


def test_folds_hold_equal_shares_of_each_class(spark):
    loans = made_up_loans(spark)
    dealt = deal_folds(loans, "y", loans.columns, groups=16)
    counts = {}
    for r in dealt.groupBy("y", "fold").count().collect():
        counts.setdefault(r.y, []).append(r["count"])
    assert all(len(c) == 5 and max(c) - min(c) <= 1 for c in counts.values())
    again = deal_folds(loans.repartition(5, "b"), "y", loans.columns, groups=16)
    assert sorted(map(str, again.collect())) == sorted(map(str, dealt.collect()))


def test_tuned_model_is_saved(spark, small_dir):
    rows = jobs.tune_logistic_regression(spark, small_dir).collect()
    assert len(rows) == 4 and sum(r.chosen for r in rows) == 1
    registry = jobs._registry(spark, small_dir)
    saved = registry.latest(jobs._stored(spark, small_dir).path).where("model_name = 'LogisticRegression'").first()
    assert registry.load(saved.run_id).linear.features


def test_later_months_change_nothing_before(spark, small_dir):
    scores, applications = tables.model_scores(spark, small_dir), tables.loan_applications(spark, small_dir)
    early = applications.where("applied_at < '2026-04-01'")
    got = monthly_performance(scores, early).toPandas()
    whole = monthly_performance(scores, applications).where("month < '2026-04-01'").toPandas()
    assert_same(got, whole)
    assert len(got) > 10


def test_months_are_followed_across_score_ranges(spark):
    """Every measure against plain counting, with some 40 ranges of scores in a run; the scores are made up."""
    rng = np.random.default_rng(3)
    rows = pd.DataFrame({"run_id": rng.choice(["a", "b"], 900), "loan_id": np.arange(900).astype(str), "y_true": rng.integers(0, 2, 900)})
    rows["y_proba"] = np.round(rng.random(900) * 0.7 + 0.3 * rows.y_true, 3)
    rows["month"] = rng.integers(1, 6, 900)
    rows.loc[rows.month == 1, "y_true"] = 0
    applied = pd.DataFrame({"loan_id": rows.loan_id, "applied_at": pd.to_datetime([f"2026-0{m}-11" for m in rows.month])})
    found = monthly_performance(spark.createDataFrame(rows.drop(columns="month")), spark.createDataFrame(applied), range_rows=10)
    got = {(r.run_id, r.month.month): r for r in found.collect()}
    assert len(got) == 10
    for (run, month), row in got.items():
        of_run = rows[rows.run_id == run]
        own, first, before = of_run[of_run.month == month], of_run[of_run.month == 1], of_run[of_run.month < month]
        values = np.sort(of_run.y_proba.unique())[::-1]
        shares = [(part.y_proba.to_numpy()[:, None] >= values).mean(axis=0) for part in (own, first)]
        assert row.score_shift == pytest.approx(np.abs(shares[0] - shares[1]).max(), abs=1e-12)
        good, bad = (own.y_proba[own.y_true == y].to_numpy() for y in (0, 1))
        if month == 1:
            assert row.roc_auc is None
        else:
            assert row.roc_auc == pytest.approx(np.mean((bad[:, None] > good) + 0.5 * (bad[:, None] == good)), abs=1e-12)
        if month <= 2:
            assert (row.threshold, row.precision, row.recall) == (None, None, None)
            continue
        tp, fp = ((before.y_proba[before.y_true == y].to_numpy()[:, None] >= values).sum(axis=0) for y in (1, 0))
        lead = tp * (before.y_true == 0).sum() - fp * (before.y_true == 1).sum()
        assert row.threshold == values[lead.argmax()]
        hit = own.y_proba >= row.threshold
        assert (row.precision, row.recall) == (pytest.approx(own.y_true[hit].mean()), pytest.approx(hit[own.y_true == 1].mean()))
