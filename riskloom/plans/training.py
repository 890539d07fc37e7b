"""Training jobs: fit, score the test rows, evaluate, and record the run.

Each job reads stored prepared rows (train and test partitions), fits one
model family, scores the test rows, evaluates them either at the model's own
0.5 cut-off or at the Youden-optimal cut-off, and records the run:

* parameters and metrics go to long run tables (appended, keyed by run id);
* loss curves, where the family has one, go to a curve table;
* the model is saved as a bundle with its levels and scaler;
* the model's summary row replaces its previous summary.

Model families and their run names:

================================  ============================  ===============================
family                            experiment                    summary model name
================================  ============================  ===============================
logistic regression               Logistic_Regression           LogisticRegression
random forest                     Random_Forest_Optimal         RandomForest_Optimal
second-order boosted trees        Gradient_Boosting_Optimal     XGBoost_Optimal
linear discriminant analysis      Linear_Discriminant_Analysis  LinearDiscriminantAnalysis
symmetric boosted trees           CatBoost_Optimal              CatBoost_Optimal
================================  ============================  ===============================
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators.evaluation import Evaluation, flatten_report
from riskloom.operators.models import boosting, forest, linear
from riskloom.operators.schema import LOANS
from riskloom.operators.tracking import SUMMARY_COLUMNS
from riskloom.operators.weights import class_counts, weight_by_max, weight_by_share, weight_expr
from riskloom.plans.modeling import LoanModel
from riskloom.plans.preparation import ROW_ID, SPLIT
from riskloom.plans.registry import ModelRegistry
from riskloom.plans.storage import StoredPreparation
from riskloom.sources import runstore

LABEL = LOANS.label


@dataclass(frozen=True)
class Family:
    key: str
    experiment: str
    run_name: str
    model_name: str
    optimal: bool


LOGISTIC = Family("logistic_regression", "Logistic_Regression", "logistic_regression_best_params", "LogisticRegression", False)
FOREST = Family("random_forest", "Random_Forest_Optimal", "random_forest_optimal_threshold", "RandomForest_Optimal", True)
PER_NODE_TREES = Family("gradient_boosting", "Gradient_Boosting_Optimal", "xgboost_optimal_threshold", "XGBoost_Optimal", True)
LDA = Family("lda", "Linear_Discriminant_Analysis", "lda_standard", "LinearDiscriminantAnalysis", False)
SYMMETRIC_TREES = Family("symmetric_boosting", "CatBoost_Optimal", "catboost_optimal_threshold", "CatBoost_Optimal", True)
FAMILIES = [LOGISTIC, FOREST, PER_NODE_TREES, LDA, SYMMETRIC_TREES]


@dataclass
class FitOutcome:
    model: LoanModel
    test_scores: DataFrame  # row_id, defaulted, score
    params: dict[str, str]
    curves: dict[str, list[float]] = field(default_factory=dict)
    extra_metrics: dict[str, float] = field(default_factory=dict)
    coefficients: list[tuple[str, float]] | None = None


def _shape(stored: StoredPreparation) -> dict[str, int]:
    r = stored.rows.agg(
        F.count_if(F.col(SPLIT) == "train").alias("tr"), F.count_if(F.col(SPLIT) == "test").alias("te")
    ).collect()[0]
    return {"training_samples": r["tr"], "test_samples": r["te"], "feature_count": len(stored.features)}


def _bundle(stored: StoredPreparation, kind: str, **kw) -> LoanModel:
    return LoanModel(kind, stored.features, stored.levels, stored.scaler, **kw)


def fit_logistic_regression(stored: StoredPreparation, C: float = 1e-4, class_weight: dict | None = None) -> FitOutcome:
    weights = class_weight or {0: 1.0, 1: 7.0}
    lm = linear.fit_logistic(stored.train(), stored.features, LABEL, C=C, class_weight=weights)
    model = _bundle(stored, "linear", linear=lm)
    test = linear.complete_rows(stored.test(), stored.features)
    scores = model.score_prepared(test).select(ROW_ID, LABEL, "score")
    params = {
        "C": str(C),
        "penalty": "l2",
        "max_iter": "2000",
        "class_weight": "{" + ", ".join(f"{k}: {v:g}" for k, v in sorted(weights.items())) + "}",
        "random_state": "42",
        "model_type": "LogisticRegression",
        "data_source": "loan_records",
    }
    return FitOutcome(model, scores, params, coefficients=lm.terms())


def fit_lda(stored: StoredPreparation) -> FitOutcome:
    lm = linear.fit_lda(stored.train(), stored.features, LABEL)
    model = _bundle(stored, "linear", linear=lm)
    test = linear.complete_rows(stored.test(), stored.features)
    scores = model.score_prepared(test).select(ROW_ID, LABEL, "score")
    params = {
        "priors": str(list(linear.LDA_PRIORS)),
        "model_type": "LinearDiscriminantAnalysis",
        "threshold": "0.5",
    }
    return FitOutcome(model, scores, params, coefficients=lm.terms())


def fit_random_forest(stored: StoredPreparation, params: forest.ForestParams = forest.FOREST_PRESET) -> FitOutcome:
    train = stored.train()
    w = weight_by_share(class_counts(train, LABEL))
    rf = forest.fit_forest(train.withColumn("__w", weight_expr(LABEL, w)), stored.features, LABEL, "__w", params)
    model = _bundle(stored, "forest", forest=rf)
    scores = model.score_prepared(stored.test()).select(ROW_ID, LABEL, "score")
    logged = {
        "n_estimators": str(params.n_trees),
        "max_depth": str(params.max_depth),
        "min_samples_split": str(2 * params.min_rows_per_leaf),
        "min_samples_leaf": str(params.min_rows_per_leaf),
        "max_features": str(params.feature_fraction),
        "bootstrap": "False",
        "class_weight": "balanced",
        "random_state": str(params.seed),
        "model_type": "RandomForestClassifier",
        "threshold_method": "optimal_youden",
    }
    return FitOutcome(model, scores, logged)


def _fit_trees(stored: StoredPreparation, params: boosting.BoostingParams, by_max: bool) -> tuple[LoanModel, boosting.BoostingResult]:
    rows = stored.rows
    train_counts = class_counts(stored.train(), LABEL)
    w = weight_by_max(train_counts) if by_max else weight_by_share(train_counts)
    test_counts = class_counts(stored.test(), LABEL)
    ew = weight_by_max(test_counts) if by_max else {c: 1.0 for c in test_counts}
    result = boosting.fit_boosting(
        rows,
        stored.features,
        LABEL,
        is_train=F.col(SPLIT) == "train",
        weight=weight_expr(LABEL, w),
        row_id=ROW_ID,
        params=params,
        eval_weight=weight_expr(LABEL, ew),
    )
    return _bundle(stored, "trees", trees=result.model), result


def fit_gradient_boosting(stored: StoredPreparation, params: boosting.BoostingParams = boosting.PER_NODE_PRESET) -> FitOutcome:
    model, result = _fit_trees(stored, params, by_max=False)
    scores = model.score_prepared(stored.test()).select(ROW_ID, LABEL, "score")
    logged = {
        "n_estimators": str(params.n_rounds),
        "max_depth": str(params.max_depth),
        "learning_rate": str(params.learning_rate),
        "subsample": str(params.row_fraction),
        "colsample_bytree": str(params.col_fraction),
        "min_child_weight": str(params.min_child_hessian),
        "gamma": str(params.min_split_gain),
        "reg_lambda": str(params.reg_lambda),
        "random_state": str(params.seed),
        "model_type": "SecondOrderBoostedTrees",
        "threshold_method": "optimal_youden",
        "sample_weights": "balanced",
    }
    return FitOutcome(model, scores, logged, curves={"train_logloss": result.train_loss})


def fit_symmetric_boosting(stored: StoredPreparation, params: boosting.BoostingParams = boosting.SYMMETRIC_PRESET) -> FitOutcome:
    model, result = _fit_trees(stored, params, by_max=True)
    scores = model.score_prepared(stored.test()).select(ROW_ID, LABEL, "score")
    logged = {
        "iterations": str(params.n_rounds),
        "depth": str(params.max_depth),
        "learning_rate": str(params.learning_rate),
        "l2_leaf_reg": str(params.reg_lambda),
        "subsample": str(params.row_fraction),
        "bootstrap_type": "Bernoulli",
        "auto_class_weights": "Balanced",
        "random_seed": str(params.seed),
        "early_stopping_rounds": str(params.early_stopping_rounds),
        "model_type": "SymmetricBoostedTrees",
        "threshold_method": "optimal_youden",
    }
    return FitOutcome(
        model,
        scores,
        logged,
        curves={"test_logloss": result.eval_loss},
        extra_metrics={"best_iteration": float(result.kept_rounds), "rounds_trained": float(result.rounds_trained)},
    )


def fit_family(stored: StoredPreparation, family: Family) -> tuple[dt.datetime, FitOutcome]:
    start = dt.datetime.now(dt.timezone.utc)
    return start, FITTERS[family.key](stored)


def train_families(spark: SparkSession, stored: StoredPreparation, families: list[Family], root: str) -> DataFrame:
    """Fit several families concurrently on the same stored rows, then record each run.

    The fits are independent, so their Spark jobs are submitted from separate
    driver threads and share the cluster; recording writes to shared tables
    and runs one family at a time.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=len(families)) as pool:
        futures = [pool.submit(fit_family, stored, f) for f in families]
        fitted = [f.result() for f in futures]
    out = None
    for family, fit in zip(families, fitted):
        row = train_and_record(spark, stored, family, root, fitted=fit)
        out = row if out is None else out.unionByName(row)
    return out


def record_tuned_logistic(spark: SparkSession, stored: StoredPreparation, candidates: list[Row], root: str) -> DataFrame:
    """Refit the chosen strength on all training rows, evaluate, save and record it, with every candidate's results."""
    chosen = next(c for c in candidates if c.chosen)
    start = dt.datetime.now(dt.timezone.utc)
    outcome = fit_logistic_regression(stored, C=chosen.c)
    summary = train_and_record(spark, stored, LOGISTIC, root, fitted=(start, outcome))
    tuning = uuid.uuid4().hex
    end = dt.datetime.now(dt.timezone.utc)
    runs = [(f"{tuning}-{i}", c) for i, c in enumerate(candidates)]
    spark.createDataFrame([(run, "C", str(c.c)) for run, c in runs], "run_id string, param_key string, param_value string").write.mode("append").parquet(
        f"{root}/params"
    )
    metrics = [(run, name, float(c[name]), 0, end) for run, c in runs for name in ("mean_auc", "sd_auc")]
    spark.createDataFrame(metrics, "run_id string, metric_key string, metric_value double, step long, logged_at timestamp").write.mode("append").parquet(
        f"{root}/metrics"
    )
    return summary


def saved_families(spark: SparkSession, stored: StoredPreparation, root: str) -> DataFrame:
    """The last saved run of every family on these rows; families without one are trained first."""
    registry = ModelRegistry(spark, root)
    present = {row.model_name for row in registry.latest(stored.path).collect()}
    missing = [f for f in FAMILIES if f.model_name not in present]
    if missing:
        train_families(spark, stored, missing, root)
    return registry.latest(stored.path)


FITTERS = {
    "logistic_regression": fit_logistic_regression,
    "random_forest": fit_random_forest,
    "gradient_boosting": fit_gradient_boosting,
    "lda": fit_lda,
    "symmetric_boosting": fit_symmetric_boosting,
}


def evaluate_scores(scores: DataFrame, run_id: str, optimal: bool) -> DataFrame:
    """One row: threshold, AUC and class-1 metrics of the test scores."""
    tagged = scores.withColumn("run_id", F.lit(run_id))
    ev = Evaluation(tagged, ["run_id"], label=LABEL, score="score", repeats=True)
    return ev.optimal() if optimal else ev.at_default(0.5)


class RunRecorder:
    """Writes run records under one folder: runs, params, metrics, curves, summary."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def record(self, family: Family, run_id: str, start: dt.datetime, params: dict[str, str], metrics: dict[str, float], curves: dict[str, list[float]], summary: DataFrame) -> None:
        spark = self.spark
        end = dt.datetime.now(dt.timezone.utc)
        run_schema = "run_id string, experiment string, run_name string, model_name string, run_status string, start_time timestamp, end_time timestamp"
        spark.createDataFrame(
            [(run_id, family.experiment, family.run_name, family.model_name, "FINISHED", start, end)], run_schema
        ).write.mode("append").parquet(f"{self.root}/runs")
        spark.createDataFrame(
            [(run_id, k, v) for k, v in sorted(params.items())], "run_id string, param_key string, param_value string"
        ).write.mode("append").parquet(f"{self.root}/params")
        spark.createDataFrame(
            [(run_id, k, float(v), 0, end) for k, v in sorted(metrics.items()) if v is not None],
            "run_id string, metric_key string, metric_value double, step long, logged_at timestamp",
        ).write.mode("append").parquet(f"{self.root}/metrics")
        curve_rows = [(run_id, name, i + 1, float(v)) for name, vals in curves.items() for i, v in enumerate(vals)]
        if curve_rows:
            spark.createDataFrame(
                curve_rows, "run_id string, curve string, round int, logloss double"
            ).write.mode("append").parquet(f"{self.root}/curves")
        runstore.upsert_summary(spark, summary.withColumn("end_time", F.lit(end)), f"{self.root}/summary")


def train_and_record(
    spark: SparkSession, stored: StoredPreparation, family: Family, root: str, fitted: tuple | None = None
) -> DataFrame:
    """Fit one family on stored rows, evaluate on test rows, record the run; return its summary row.

    ``fitted`` may carry an already fitted (start time, outcome) pair.
    """
    start, outcome = fitted if fitted is not None else fit_family(stored, family)
    run_id = uuid.uuid4().hex
    ev = evaluate_scores(outcome.test_scores, run_id, family.optimal).collect()[0]
    params = dict(outcome.params)
    metrics: dict[str, float] = {}
    if family.optimal:
        metrics.update(
            optimal_threshold=ev["threshold"],
            roc_auc_optimal=ev["roc_auc"],
            accuracy_optimal=ev["accuracy"],
            precision_optimal=ev["precision"],
            recall_optimal=ev["recall"],
            f1_score_optimal=ev["f1"],
        )
    else:
        metrics.update(
            roc_auc=ev["roc_auc"], accuracy=ev["accuracy"], precision=ev["precision"], recall=ev["recall"], f1_score=ev["f1"]
        )
    if family is LOGISTIC:
        tagged = outcome.test_scores.withColumn("run_id", F.lit(run_id))
        report = Evaluation(tagged, ["run_id"], label=LABEL, score="score", repeats=True).classification_report(0.5)
        for r in flatten_report(report, ["run_id"]).collect():
            metrics[r["metric_key"]] = r["metric_value"]
    if family is not LOGISTIC and family is not FOREST:
        params.update({k: str(v) for k, v in _shape(stored).items()})
    metrics.update(outcome.extra_metrics)
    summary_schema = T.StructType(
        [
            T.StructField("model_name", T.StringType()),
            T.StructField("run_id", T.StringType()),
            T.StructField("threshold_method", T.StringType()),
            T.StructField("threshold", T.DoubleType()),
            T.StructField("roc_auc", T.DoubleType()),
            T.StructField("accuracy", T.DoubleType()),
            T.StructField("precision", T.DoubleType()),
            T.StructField("recall", T.DoubleType()),
            T.StructField("f1", T.DoubleType()),
        ]
    )
    summary = spark.createDataFrame(
        [
            (
                family.model_name,
                run_id,
                "optimal_youden" if family.optimal else "default",
                float(ev["threshold"]),
                ev["roc_auc"],
                ev["accuracy"],
                ev["precision"],
                ev["recall"],
                ev["f1"],
            )
        ],
        summary_schema,
    )
    model = replace(outcome.model, threshold=float(ev["threshold"]), inclusive=family.optimal)
    ModelRegistry(spark, root).save(model, family.model_name, run_id, ev["roc_auc"], stored.path)
    RunRecorder(spark, root).record(family, run_id, start, params, metrics, outcome.curves, summary)
    return summary.select(*SUMMARY_COLUMNS)
