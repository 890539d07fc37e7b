"""Saved models of all five families: scoring, importances and promotion."""

import pytest
from pyspark.sql import functions as F

from riskloom.plans import jobs, training
from riskloom.plans.registry import ModelRegistry
from riskloom.session import job_root


@pytest.fixture(scope="module")
def best(spark, data_dir):
    return jobs.score_with_best_model(spark, data_dir).cache()


@pytest.fixture(scope="module")
def registry(spark, data_dir, best):
    return ModelRegistry(spark, f"{job_root(spark, data_dir)}/tracker")


def saved(registry, spark, data_dir):
    return {r.model_name: r for r in registry.latest(jobs._stored(spark, data_dir).path).collect()}


def test_the_best_model_scores_every_line(spark, data_dir, best, registry):
    models = saved(registry, spark, data_dir)
    assert set(models) == {f.model_name for f in training.FAMILIES}
    assert all(m.roc_auc >= 0.75 for m in models.values()), models
    top = max(models.values(), key=lambda m: m.roc_auc)
    assert [tuple(r) for r in best.select("model_name", "run_id").distinct().collect()] == [(top.model_name, top.run_id)]
    lines = spark.read.parquet(f"{data_dir}/loan_csv_lines.parquet").where("line_no > 1")
    assert best.count() == lines.count() == best.join(lines, ["file_name", "line_no"]).count()
    again = jobs.score_with_best_model(spark, data_dir)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, best.collect()), key=str)


def test_any_saved_run_can_score(spark, data_dir, registry):
    for name, run in saved(registry, spark, data_dir).items():
        model = registry.load(run.run_id)
        rows = jobs.score_with_best_model(spark, data_dir, run.run_id)
        linear = name in ("LogisticRegression", "LinearDiscriminantAnalysis")
        assert model.inclusive != linear and (model.threshold == 0.5) == linear
        rule = F.col("score") > 0.5 if linear else F.col("score") >= model.threshold
        assert rows.where(~F.col("predicted").eqNullSafe(rule.cast("int"))).count() == 0
        assert (rows.where("score IS NULL").count() > 0) == linear
    with pytest.raises(ValueError, match="no saved model"):
        registry.model_name("nothing")


def test_importances_of_all_models(spark, data_dir, registry):
    rows = jobs.feature_importance(spark, data_dir).collect()
    assert len(rows) == 120 == len({(r.model_name, r.feature) for r in rows})
    for name, run in saved(registry, spark, data_dir).items():
        own = {r.feature: r for r in rows if r.model_name == name}
        total = sum(abs(r.importance) for r in own.values())
        assert all(r.share == pytest.approx(abs(r.importance) / total) for r in own.values())
        assert all(r.importance_rank == 1 + sum(abs(o.importance) > abs(r.importance) for o in own.values()) for r in own.values())
        if name == "RandomForest_Optimal":
            # MLlib scales each tree's gains on their own, so only the leading features must agree.
            scaled = registry.load(run.run_id).forest.featureImportances.toArray()
            features = registry.load(run.run_id).features
            assert features[scaled.argmax()] in {f for f, r in own.items() if r.importance_rank <= 2}


def test_promotion_keeps_the_replaced_model(registry, spark, data_dir):
    first, second, *_ = (r.run_id for r in saved(registry, spark, data_dir).values())
    assert registry.current("test") is None
    registry.promote("test", first)
    registry.promote("test", second)
    assert registry.current("test") == second and registry.load(first).features
