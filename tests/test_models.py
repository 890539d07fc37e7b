import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators.curves import early_stopping
from riskloom.operators.models import boosting, forest, linear


def test_lda_one_feature_closed_form(spark):
    df = spark.createDataFrame([(0.0, 0), (2.0, 0), (4.0, 1), (6.0, 1)], "x double, y int")
    m = linear.fit_lda(df, ["x"], "y", priors=(0.5, 0.5))
    assert m.coefficients[0] == pytest.approx(2.0) and m.intercept == pytest.approx(-6.0)


def _numpy_logistic(x, y, s, C):
    xt = np.hstack([x, np.ones((len(x), 1))])
    theta = np.zeros(xt.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-xt @ theta))
        g = theta + C * xt.T @ (s * (p - y))
        h = np.eye(len(theta)) + C * (xt * (s * p * (1 - p))[:, None]).T @ xt
        step = np.linalg.solve(h, g)
        theta -= step
        if np.abs(step).max() < 1e-14:
            break
    return theta


def test_logistic_matches_numpy_newton_with_penalised_intercept(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3))
    y = (x @ np.array([1.0, -2.0, 0.5]) + rng.normal(size=400) > 1.0).astype(int)
    rows = [(float(a), float(b), float(c), int(t)) for (a, b, c), t in zip(x, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y int")
    C = 0.05
    m = linear.fit_logistic(df, ["a", "b", "c"], "y", C=C, class_weight={0: 1.0, 1: 7.0})
    s = np.where(y == 1, 7.0, 1.0)
    want = _numpy_logistic(x, y, s, C)
    assert np.allclose(m.coefficients + [m.intercept], want, rtol=1e-6, atol=1e-9)


def test_early_stopping_patience_example(spark):
    curve = spark.createDataFrame(
        [("r", i + 1, v) for i, v in enumerate([0.6, 0.5, 0.5, 0.55, 0.4])], "run_id string, round int, logloss double"
    )
    r = early_stopping(curve, patience=2).collect()[0]
    assert (r["stopped_after"], r["best_round"], r["best_logloss"], r["rounds_available"]) == (4, 2, 0.5, 5)


def test_first_tree_root_split_is_the_best_over_all_bins(spark):
    rng = np.random.default_rng(5)
    n = 300
    x = rng.normal(size=(n, 2))
    y = (x[:, 0] > 0.3).astype(int)
    rows = [(f"r{i}", float(a), float(b), int(t), "train") for i, ((a, b), t) in enumerate(zip(x, y))]
    rows += [(f"t{i}", 0.0, 0.0, i % 2, "test") for i in range(10)]
    df = spark.createDataFrame(rows, "id string, a double, b double, y int, split string")
    params = boosting.BoostingParams(n_rounds=1, max_depth=1, reg_lambda=1.0, learning_rate=1.0)
    res = boosting.fit_boosting(df, ["a", "b"], "y", F.col("split") == "train", F.lit(1.0), "id", params)
    f, thr, _ = res.model.trees[0].splits[0]
    # Exhaustive search over the same edges, from margin 0: g = 0.5 - y, h = 0.25.
    edges = boosting.quantile_edges(df.where("split = 'train'"), ["a", "b"])
    g = 0.5 - y
    best = None
    for j, name in enumerate(["a", "b"]):
        for e in sorted(set(edges[name])):
            left = x[:, j] <= e
            gl, hl = g[left].sum(), 0.25 * left.sum()
            gr, hr = g[~left].sum(), 0.25 * (~left).sum()
            gain = gl**2 / (hl + 1) + gr**2 / (hr + 1) - g.sum() ** 2 / (0.25 * n + 1)
            if best is None or gain > best[0] + 1e-12:
                best = (gain, j, e)
    assert (f, thr) == (best[1], best[2])


def test_ensemble_scores_match_between_numpy_and_bins(spark):
    tree = boosting.Tree({0: (0, 0.5, True), 1: (1, -1.0, False)}, {2: 0.3, 3: -0.2, 4: 0.1})
    ens = boosting.TreeEnsemble(["a", "b"], [tree])
    x = np.array([[0.1, -2.0], [0.1, 0.0], [0.9, 5.0], [np.nan, -3.0], [np.nan, np.nan]])
    m = ens.margin_numpy(x)
    assert list(m) == pytest.approx([-0.2, 0.1, 0.3, -0.2, 0.1])


def test_symmetric_trees_share_one_split_per_level(spark):
    rng = np.random.default_rng(11)
    n = 400
    x = rng.normal(size=(n, 3))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.5)).astype(int)
    rows = [(f"r{i}", float(a), float(b), float(c), int(t), "train" if i < 320 else "test") for i, ((a, b, c), t) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "id string, a double, b double, c double, y int, split string")
    params = boosting.BoostingParams(n_rounds=3, max_depth=3, reg_lambda=3.0, symmetric=True, row_fraction=0.8)
    res = boosting.fit_boosting(df, ["a", "b", "c"], "y", F.col("split") == "train", F.lit(1.0), "id", params)
    for tree in res.model.trees:
        for level in range(3):
            nodes = [n for n in tree.splits if 2**level - 1 <= n < 2 ** (level + 1) - 1]
            assert len(nodes) == 2**level
            assert len({tree.splits[n] for n in nodes}) == 1
        assert len(tree.leaves) == 8
    assert len(res.eval_loss) == res.rounds_trained == 3


def test_unreachable_child_hessian_gives_single_leaf_with_newton_value(spark):
    rows = [(f"r{i}", float(i % 7), int(i % 3 == 0), "train") for i in range(90)] + [("t0", 1.0, 0, "test"), ("t1", 2.0, 1, "test")]
    df = spark.createDataFrame(rows, "id string, a double, y int, split string")
    params = boosting.BoostingParams(n_rounds=1, max_depth=4, learning_rate=0.1, reg_lambda=1.0, min_child_hessian=1e9)
    res = boosting.fit_boosting(df, ["a"], "y", F.col("split") == "train", F.lit(1.0), "id", params)
    tree = res.model.trees[0]
    assert tree.splits == {}
    y = np.array([r[2] for r in rows[:90]], dtype=float)
    G, H = (0.5 - y).sum(), 0.25 * len(y)
    assert tree.leaves[0] == pytest.approx(-0.1 * G / (H + 1.0))


def test_a_fit_leaves_the_callers_settings_alone(spark, monkeypatch):
    keys = ("spark.sql.adaptive.enabled", "spark.sql.codegen.wholeStage", "spark.sql.shuffle.partitions")
    before, seen = [spark.conf.get(k, None) for k in keys], []
    leaf_ids = boosting._leaf_ids

    def watched(tree):
        seen.append([spark.conf.get(k, None) for k in keys])
        return leaf_ids(tree)

    monkeypatch.setattr(boosting, "_leaf_ids", watched)
    df = spark.createDataFrame([(str(i), float(i), i % 2, "train") for i in range(40)], "id string, a double, y int, split string")
    params = boosting.BoostingParams(n_rounds=2, max_depth=2)
    boosting.fit_boosting(df, ["a"], "y", F.col("split") == "train", F.lit(1.0), "id", params)
    assert seen == [before, before]


def test_rows_travel_in_blocks_and_count_once_each(spark):
    rows = [(i, i % 4 > 0, float(i % 2), 2.0, None if i % 5 == 0 else float(i % 7), float(i % 3)) for i in range(1000)]
    df = spark.createDataFrame(rows, "key long, train boolean, y double, weight double, a double, b double").coalesce(2)
    stored = boosting._binned(df, ["a", "b"], {"a": [1.0, 3.0], "b": [0.0]})
    batches = stored.toArrow().to_batches()
    assert sum(batch.num_rows for batch in batches) <= 2
    level = boosting._Level(32, [], boosting._BinWalk(boosting.Tree()), [0], [0, 1], np.array([2, 1]), True, 1, 42, 1.0)
    total = sum(level(batch) for batch in batches)
    gradients, hessians = (level.histograms(total)[0][i] for i in (0, 1))
    want = np.zeros((2, 2, 33))
    for _, train, y, weight, a, b in rows:
        if train:
            for f, at in enumerate((32 if a is None else (a > 1) + (a > 3), int(b > 0))):
                want[:, f, at] += weight * (0.5 - y), weight * 0.25
    assert np.allclose([gradients, hessians], want)
    assert total[1] == 750 and total[3] == 500 and total[0] == pytest.approx(750 * np.log(2))


def test_every_core_gets_its_share_of_the_blocks(spark, monkeypatch):
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 10)
    passes, summed = [], boosting.summed_blocks

    def watched(state, level, size):
        passes.append(state.map(lambda block: block["n"][0].as_py()).glom().map(sum).collect())
        return summed(state, level, size)

    monkeypatch.setattr(boosting, "summed_blocks", watched)
    cores = spark.sparkContext.defaultParallelism
    rows = [(str(i), float(i % 9), i % 2, "train") for i in range(100 * cores)]
    df = spark.createDataFrame(rows, "id string, a double, y int, split string").coalesce(1)
    boosting.fit_boosting(df, ["a"], "y", F.col("split") == "train", F.lit(1.0), "id", boosting.BoostingParams(n_rounds=1, max_depth=1))
    assert passes[0] == [100] * cores


def test_forest_tasks_read_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(forest, "TASK_ROWS", 100)
    rows = spark.range(5000).selectExpr("id", "id % 7 AS a").coalesce(1)
    shares = [forest.in_even_shares(rows).rdd.map(tuple).glom().collect() for _ in range(2)]
    assert max(map(len, shares[0])) < 200 and shares[0] == shares[1]
    assert sorted(row for share in shares[0] for row in share) == [(i, i % 7) for i in range(5000)]
