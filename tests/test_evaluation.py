import math
import random

import pytest
from pyspark.sql import functions as F

from riskloom.operators.evaluation import Evaluation, approx_auc, flatten_report, roc_points


def _scores(spark, groups):
    rows = []
    for run, (pos, neg) in groups.items():
        rows += [(run, f"{run}-p{i}", 1, s) for i, s in enumerate(pos)]
        rows += [(run, f"{run}-n{i}", 0, s) for i, s in enumerate(neg)]
    return spark.createDataFrame(rows, "run_id string, loan_id string, y_true int, y_proba double")


# Small made-up scoring runs covering ties, a tie in J, an inverted ranking,
# constant scores and a run with one class only.
CASES = {
    "tied": ([0.9, 0.7, 0.6, 0.6], [0.8, 0.6, 0.4, 0.3, 0.2, 0.1]),
    "tiedj": ([0.9, 0.7], [0.8, 0.1]),
    "inverted": ([0.2, 0.1], [0.9, 0.8]),
    "constant": ([0.5, 0.5], [0.5, 0.5]),
    "oneclass": ([0.3, 0.4], []),
}


def test_edge_cases(spark):
    ev = Evaluation(_scores(spark, CASES))
    opt = {r["run_id"]: r for r in ev.optimal().collect()}
    assert set(opt) == {"tied", "tiedj", "inverted", "constant"}
    t = opt["tied"]
    assert t["threshold"] == 0.6 and t["roc_auc"] == pytest.approx(0.833333, abs=1e-6)
    assert (t["accuracy"], t["precision"], t["recall"], t["f1"]) == pytest.approx((0.8, 2 / 3, 1.0, 0.8))
    assert opt["tiedj"]["threshold"] == 0.9 and opt["tiedj"]["roc_auc"] == 0.75
    assert opt["inverted"]["roc_auc"] == 0.0 and math.isinf(opt["inverted"]["threshold"])
    assert opt["constant"]["roc_auc"] == 0.5 and math.isinf(opt["constant"]["threshold"])
    for k in ("inverted", "constant"):
        assert (opt[k]["precision"], opt[k]["recall"], opt[k]["f1"]) == (0.0, 0.0, 0.0)
    conf = {r["run_id"]: r for r in ev.confusion_at_youden().collect()}
    assert (conf["tied"]["tp"], conf["tied"]["fp"]) == (4, 2)


def test_threshold_is_inclusive_and_default_cutoff_strict(spark):
    df = _scores(spark, {"r": ([0.5, 0.9], [0.5, 0.1])})
    ev = Evaluation(df)
    pred = {r["loan_id"]: r["predicted"] for r in ev.apply_youden().collect()}
    assert ev.youden().collect()[0]["threshold"] == 0.9
    assert pred == {"r-p0": 0, "r-p1": 1, "r-n0": 0, "r-n1": 0}
    half = ev.confusion_at(0.5, strict=True).collect()[0]
    assert (half["tp"], half["fp"]) == (1, 0)


def _brute_auc(pos, neg):
    good = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return good / (len(pos) * len(neg))


def test_auc_matches_pair_counting_and_bucketing_changes_nothing(spark):
    rnd = random.Random(7)
    groups = {}
    for g in range(4):
        pos = [round(rnd.random(), 2) for _ in range(60)]
        neg = [round(rnd.random() * 0.8, 2) for _ in range(140)]
        groups[f"g{g}"] = (pos, neg)
    df = _scores(spark, groups)
    ev = Evaluation(df)
    auc = {r["run_id"]: r["roc_auc"] for r in ev.roc_auc().collect()}
    for g, (pos, neg) in groups.items():
        assert auc[g] == pytest.approx(_brute_auc(pos, neg), abs=1e-12)
    # Force many score ranges per run: cumulative counts must not change.
    small = roc_points(ev.counts, ["run_id"], range_rows=3)
    whole = roc_points(ev.counts, ["run_id"], range_rows=10**9)
    cols = ["run_id", "score", "tp", "fp", "next_pos", "next_neg", "is_first", "is_last"]
    assert sorted(small.select(*cols).collect()) == sorted(whole.select(*cols).collect())
    approx = {r["run_id"]: r["approx_auc"] for r in approx_auc(df).collect()}
    for g in groups:
        assert abs(approx[g] - auc[g]) <= 0.002


def test_auc_unchanged_by_increasing_transform(spark):
    df = _scores(spark, {k: v for k, v in CASES.items() if k != "oneclass"})
    a = {r["run_id"]: r["roc_auc"] for r in Evaluation(df).roc_auc().collect()}
    b = {r["run_id"]: r["roc_auc"] for r in Evaluation(df.withColumn("y_proba", F.exp(F.col("y_proba") * 3))).roc_auc().collect()}
    assert a == b


def test_repeated_rows_count_once(spark):
    df = _scores(spark, {"r": ([0.9, 0.7], [0.8, 0.1])})
    doubled = df.unionByName(df).unionByName(
        spark.createDataFrame([("r", "x", 1, None)], "run_id string, loan_id string, y_true int, y_proba double")
    )
    assert Evaluation(doubled).roc_auc().collect() == Evaluation(df).roc_auc().collect()


def test_curve_drops_collinear_points_and_starts_at_infinity(spark):
    df = _scores(spark, {"r": ([0.9, 0.8, 0.7], [0.3, 0.2, 0.1])})
    rows = sorted(Evaluation(df).roc_curve().collect(), key=lambda r: -r["threshold"])
    assert math.isinf(rows[0]["threshold"]) and (rows[0]["tp"], rows[0]["fp"]) == (0, 0)
    assert [r["threshold"] for r in rows[1:]] == [0.9, 0.7, 0.1]


def test_report_has_four_rows_per_run_and_sixteen_values(spark):
    df = _scores(spark, CASES)
    ev = Evaluation(df)
    rep = ev.classification_report(0.5)
    assert rep.count() == 4 * len(CASES)
    flat = flatten_report(rep, ["run_id"])
    keys = {r["metric_key"] for r in flat.where(F.col("run_id") == "tied").collect()}
    assert len(keys) == 16 and "class_macro avg_f1-score" in keys


def test_calibration_deciles_match_exact_counts(spark):
    from riskloom.operators.evaluation import calibration_table

    # Made-up run: 200 distinct scores; every third row is a default.
    rows = [("c", f"l{i}", 1 if i % 3 == 0 else 0, (i + 0.5) / 200) for i in range(200)]
    df = spark.createDataFrame(rows, "run_id string, loan_id string, y_true int, y_proba double")
    got = {r["score_bin"]: r for r in calibration_table(df).collect()}
    assert sorted(got) == list(range(1, 11))
    for b in range(1, 11):
        members = [r for r in rows if (b - 1) * 20 <= rows.index(r) < b * 20]
        assert got[b]["rows"] == 20
        assert got[b]["default_rate"] == pytest.approx(sum(r[2] for r in members) / 20)
        assert got[b]["mean_score"] == pytest.approx(sum(r[3] for r in members) / 20)


def test_cost_optimal_cutoff_on_tied_scores(spark):
    ev = Evaluation(_scores(spark, {"tied": CASES["tied"], "constant": CASES["constant"]}))
    got = {r["run_id"]: r for r in ev.cost_optimal(fp_cost=1.0, fn_cost=7.0).collect()}
    assert (got["tied"]["threshold"], got["tied"]["tp"], got["tied"]["fp"], got["tied"]["cost"]) == (0.6, 4, 2, 2.0)
    assert got["tied"]["cost_per_loan"] == pytest.approx(0.2)
    assert (got["constant"]["threshold"], got["constant"]["cost"]) == (0.5, 2.0)


def test_population_stability_terms(spark):
    from riskloom.operators.evaluation import population_stability

    ref = spark.createDataFrame([(i / 100,) for i in range(100)], "score double")
    same = population_stability(ref, ref).collect()
    assert len(same) == 10 and all(abs(r["psi_term"]) < 1e-12 for r in same)
    shifted = spark.createDataFrame([(0.95 + i / 10000,) for i in range(50)] + [(None,)], "score double")
    rows = {r["score_bin"]: r for r in population_stability(ref, shifted).collect()}
    assert rows[10]["current_rows"] == 50 and rows[10]["current_share"] == 1.0
    assert sum(r["psi_term"] for r in rows.values()) > 1.0
