"""Named jobs over an input folder of loan tables.

Every function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame. Jobs that also write (splits, run
records, models, summaries) put their tables under the session's output
folder (see :mod:`riskloom.session`), in a sub-folder per input folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators import cleaning, curves, encoding, tracking, weights
from riskloom.operators.cleaning import clean_exprs
from riskloom.operators.evaluation import (
    Evaluation,
    approx_auc,
    calibration_table,
    flatten_report,
    population_stability,
)
from riskloom.operators.models import linear
from riskloom.operators.models.tuning import cross_validate
from riskloom.operators.monthly import monthly_performance
from riskloom.operators.quantiles import quantile_edges_frame
from riskloom.operators.schema import LOANS
from riskloom.plans import preparation as prep
from riskloom.plans import retraining, storage, training, validation
from riskloom.plans.modeling import LoanModel
from riskloom.plans.registry import ModelRegistry
from riskloom.session import job_root
from riskloom.sources import csv_lines, runstore, tables
from riskloom.streaming import common
from riskloom.streaming import jobs as streams

# ---------------------------------------------------------------- cleaning


def normalize_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text value of the loan rows stripped and lower-cased; other values untouched."""
    return cleaning.normalize_strings(tables.loan_records(spark, data_dir))


def map_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three yes/no flags of each loan row as booleans (unrecognised values null)."""
    raw = tables.loan_records(spark, data_dir)
    return cleaning.map_flags(raw.select(LOANS.id_col, *LOANS.flags))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned loan rows."""
    return prep.deduplicated(tables.loan_records(spark, data_dir))


def drop_if_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned loan rows without the identifier column."""
    return cleaning.drop_if_present(prep.deduplicated(tables.loan_records(spark, data_dir)), LOANS.id_col)


def duplicate_row_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of raw rows merged by deduplication, with raw row and spelling counts."""
    return cleaning.duplicate_row_groups(tables.loan_records(spark, data_dir))


def unmapped_flag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw flag spellings that are neither yes nor no, with row counts."""
    return cleaning.unmapped_flag_values(tables.loan_records(spark, data_dir))


def loan_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, NaN values and distinct values of every raw loan column."""
    return cleaning.loan_column_profile(tables.loan_records(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept loans per label value and each value's share."""
    deduped = prep.deduplicated(tables.loan_records(spark, data_dir))
    counts = deduped.groupBy(LOANS.label).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(LOANS.label, "rows", (F.col("rows") / total).alias("share"))


# ---------------------------------------------------------------- encoding


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted category levels: rank, dropped flag, indicator name and row count."""
    deduped = prep.deduplicated(tables.loan_records(spark, data_dir))
    return encoding.category_levels_table(deduped, LOANS.categoricals)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned loan id and the indicator columns of every kept category level."""
    deduped = prep.deduplicated(tables.loan_records(spark, data_dir)).cache()
    levels = encoding.fit_levels(deduped, LOANS.categoricals)
    encoded = encoding.one_hot_encode(deduped, levels)
    return encoded.select(LOANS.id_col, *levels.indicator_names())


def split_features_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept loan as row_id, unscaled features in model order and the label."""
    deduped = prep.deduplicated(tables.loan_records(spark, data_dir)).cache()
    levels = encoding.fit_levels(deduped, LOANS.categoricals)
    return prep.encode_features(deduped, levels, LOANS)


# ---------------------------------------------------------------- split, scale, weights


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    deduped = prep.deduplicated(tables.loan_records(spark, data_dir)).cache()
    return prep.split_rows(deduped, LOANS)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test assignment of every kept loan, 80/20 with exact per-class counts."""
    return _split(spark, data_dir).select(F.col(LOANS.id_col).alias(prep.ROW_ID), LOANS.label, prep.SPLIT)


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, scale and value count of every feature over training rows."""
    p = prep.prepare_loans(tables.loan_records(spark, data_dir))
    p.release()
    return p.scaler.to_frame(spark)


def apply_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept loan with standardised features (the stored prepared rows)."""
    return _stored(spark, data_dir).rows


def preprocess_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole preparation, written partitioned by split and read back."""
    return storage.prepare_and_store(spark, data_dir).rows


def explicit_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with weight 1 for label 0 and 7 for label 1."""
    train = _split(spark, data_dir).where(F.col(prep.SPLIT) == "train")
    return weights.with_explicit_weights(
        train.select(F.col(LOANS.id_col).alias(prep.ROW_ID), LOANS.label), LOANS.label, {0: 1.0, 1: 7.0}
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: training rows and balanced weights in both conventions."""
    train = _split(spark, data_dir).where(F.col(prep.SPLIT) == "train")
    counts = train.groupBy(LOANS.label).agg(F.count(F.lit(1)).alias("train_rows"))
    everyone = Window.partitionBy()
    n = F.sum("train_rows").over(everyone)
    k = F.count(F.lit(1)).over(everyone)
    top = F.max("train_rows").over(everyone)
    return counts.select(
        LOANS.label,
        "train_rows",
        (n / (k * F.col("train_rows"))).alias("weight_by_share"),
        (top / F.col("train_rows")).alias("weight_by_max"),
    )


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows, test rows and feature count of the prepared data."""
    stored = _stored(spark, data_dir)
    return stored.rows.agg(
        F.count_if(F.col(prep.SPLIT) == "train").alias("training_samples"),
        F.count_if(F.col(prep.SPLIT) == "test").alias("test_samples"),
    ).select("training_samples", "test_samples", F.lit(len(stored.features)).cast("int").alias("feature_count"))


def feature_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 32-quantile edges of each numeric loan feature."""
    deduped = prep.deduplicated(tables.loan_records(spark, data_dir))
    return quantile_edges_frame(deduped, list(LOANS.numeric), n_bins=32)


# ---------------------------------------------------------------- evaluation of stored scores


def _scores(spark: SparkSession, data_dir: str) -> Evaluation:
    return Evaluation(tables.model_scores(spark, data_dir), ["run_id"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC curve of every scoring run."""
    return _scores(spark, data_dir).roc_curve()


def youden_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Youden-optimal cut-off of every scoring run."""
    return _scores(spark, data_dir).youden().select("run_id", "threshold", "tp", "fp", "j")


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored loan labelled at its run's Youden cut-off."""
    return _scores(spark, data_dir).apply_youden("loan_id")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of every scoring run."""
    return _scores(spark, data_dir).roc_auc()


def _metric_at_youden(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    return _scores(spark, data_dir).optimal().select("run_id", "threshold", metric)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per scoring run at its Youden cut-off."""
    return _metric_at_youden(spark, data_dir, "accuracy")


def precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 precision per scoring run at its Youden cut-off."""
    return _metric_at_youden(spark, data_dir, "precision")


def recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 recall per scoring run at its Youden cut-off."""
    return _metric_at_youden(spark, data_dir, "recall")


def f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 F1-score per scoring run at its Youden cut-off."""
    return _metric_at_youden(spark, data_dir, "f1")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """tp, fp, fn, tn per scoring run at its Youden cut-off."""
    return _scores(spark, data_dir).confusion_at_youden()


def evaluate_optimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Youden cut-off, exact AUC and class-1 metrics of every scoring run."""
    return _scores(spark, data_dir).optimal()


def evaluate_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC and class-1 metrics of every scoring run at the 0.5 cut-off."""
    return _scores(spark, data_dir).at_default(0.5)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of every scoring run at 0.5."""
    return _scores(spark, data_dir).classification_report(0.5)


def flatten_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification reports as named metric values ready to record."""
    return flatten_report(_scores(spark, data_dir).classification_report(0.5), ["run_id"])


def cost_optimal_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scoring run, the cut-off with the lowest cost when a missed default costs 7 false alarms."""
    return _scores(spark, data_dir).cost_optimal(fp_cost=1.0, fn_cost=7.0)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scoring run and score decile: rows, mean predicted probability and observed default rate."""
    return calibration_table(tables.model_scores(spark, data_dir), ["run_id"])


def monthly_model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scoring run month by month: default rate, ranking, score shift and how earlier months' cut-off does."""
    return monthly_performance(tables.model_scores(spark, data_dir), tables.loan_applications(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of every scoring run from a binned curve."""
    return approx_auc(tables.model_scores(spark, data_dir), ["run_id"])


# ---------------------------------------------------------------- tracker tables


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value of every metric of every tracked run."""
    return tracking.run_metrics(tables.tracked_runs(spark, data_dir), tables.tracked_metrics(spark, data_dir))


def run_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parameter of every tracked run, appended to the stored parameter table."""
    rows = tracking.run_params(tables.tracked_runs(spark, data_dir), tables.tracked_params(spark, data_dir))
    path = f"{job_root(spark, data_dir)}/tracker/run_params"
    runstore.append_new(spark, rows, path, ["run_id", "param_key"])
    return rows


def run_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tracked run with status, duration, counts and headline AUC."""
    return tracking.run_overview(
        tables.tracked_runs(spark, data_dir),
        tables.tracked_params(spark, data_dir),
        tables.tracked_metrics(spark, data_dir),
    )


def write_metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of each model's latest finished run, upserted by model name."""
    summary = tracking.metrics_summary(tables.tracked_runs(spark, data_dir), tables.tracked_metrics(spark, data_dir))
    path = f"{job_root(spark, data_dir)}/tracker/tracked_summary"
    ends = tables.tracked_runs(spark, data_dir).select("run_id", "end_time")
    runstore.upsert_summary(spark, summary.join(ends, "run_id"), path)
    return runstore.read_summary(spark, path).join(summary.select("model_name"), "model_name", "left_semi")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current model summaries ranked by ROC AUC."""
    summary = tracking.metrics_summary(tables.tracked_runs(spark, data_dir), tables.tracked_metrics(spark, data_dir))
    return tracking.compare_models(summary)


def param_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters that differ between reruns of one experiment."""
    return tracking.param_changes(tables.tracked_runs(spark, data_dir), tables.tracked_params(spark, data_dir))


def audit_logged_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged ROC AUC of each run next to the AUC recomputed from its stored scores."""
    runs = tables.tracked_runs(spark, data_dir)
    logged = tracking.headline_auc(tables.tracked_metrics(spark, data_dir)).select("run_id", "logged_auc")
    recomputed = _scores(spark, data_dir).roc_auc().select("run_id", F.col("roc_auc").alias("recomputed_auc"))
    out = runs.select("run_id", "model_name", "run_status").join(recomputed, "run_id").join(logged, "run_id", "left")
    return out.select(
        "run_id",
        "model_name",
        "run_status",
        "logged_auc",
        "recomputed_auc",
        (F.col("logged_auc") - F.col("recomputed_auc")).alias("difference"),
    )


def evaluate_latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model family's latest finished run evaluated at its Youden cut-off."""
    latest = tracking.latest_finished_runs(tables.tracked_runs(spark, data_dir))
    scores = tables.model_scores(spark, data_dir).join(latest.select("run_id"), "run_id", "left_semi")
    opt = Evaluation(scores, ["run_id"]).optimal()
    return latest.join(opt, "run_id").select(
        "model_name", "run_id", "threshold", "roc_auc", "accuracy", "precision", "recall", "f1"
    )


# ---------------------------------------------------------------- stored boosting margins


def logloss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss after every boosting round of every stored run."""
    return curves.logloss_curve(tables.staged_margins(spark, data_dir), tables.tracked_runs(spark, data_dir))


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop round and kept round of every symmetric-boosting run (patience 50)."""
    runs = tables.tracked_runs(spark, data_dir)
    sym = runs.where(F.col("model_name").isin(*curves.CLASS_WEIGHTED_MODELS)).select("run_id")
    margins = tables.staged_margins(spark, data_dir).join(sym, "run_id", "left_semi")
    return curves.early_stopping(curves.logloss_curve(margins, runs))


# ---------------------------------------------------------------- models


def _stored(spark: SparkSession, data_dir: str):
    """Prepared rows for fitting, reused while the input content is unchanged."""
    return storage.stored_for_training(spark, data_dir)


def _written(spark: SparkSession, data_dir: str):
    """Prepared rows written afresh to the split table, replacing earlier output."""
    return storage.prepare_and_store(spark, data_dir)


def _terms(spark: SparkSession, terms: list[tuple[str, float]]) -> DataFrame:
    return spark.createDataFrame([(t, float(c)) for t, c in terms], "term string, coefficient double")


def fit_lda(spark: SparkSession, data_dir: str) -> DataFrame:
    """LDA coefficients (24 features, then the intercept) fitted on the prepared training rows."""
    stored = _stored(spark, data_dir)
    lm = linear.fit_lda(stored.train(), stored.features, LOANS.label)
    return _terms(spark, lm.terms())


def fit_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalised-intercept logistic regression coefficients on the prepared training rows."""
    stored = _stored(spark, data_dir)
    lm = linear.fit_logistic(stored.train(), stored.features, LOANS.label, C=1e-4, class_weight={0: 1.0, 1: 7.0})
    return _terms(spark, lm.terms())


def _curve_table(spark: SparkSession, data_dir: str, name: str, values: list[float]) -> None:

    rows = [(name, i + 1, float(v)) for i, v in enumerate(values)]
    spark.createDataFrame(rows, "curve string, round int, logloss double").write.mode("overwrite").parquet(
        f"{job_root(spark, data_dir)}/curves/{name}"
    )


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row scores of the class-balanced 50-tree forest."""
    out = training.fit_random_forest(_stored(spark, data_dir))
    return out.test_scores.select(prep.ROW_ID, LOANS.label, "score")


def fit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row scores of 100 rounds of second-order boosted trees; keeps the training loss curve."""
    out = training.fit_gradient_boosting(_stored(spark, data_dir))
    _curve_table(spark, data_dir, "gradient_boosting_train_logloss", out.curves["train_logloss"])
    return out.test_scores.select(prep.ROW_ID, LOANS.label, "score")


def fit_symmetric_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row scores of symmetric boosted trees with early stopping; keeps the test loss curve."""
    out = training.fit_symmetric_boosting(_stored(spark, data_dir))
    _curve_table(spark, data_dir, "symmetric_boosting_test_logloss", out.curves["test_logloss"])
    rounds = [(int(out.extra_metrics["best_iteration"]), int(out.extra_metrics["rounds_trained"]))]
    spark.createDataFrame(rounds, "kept_rounds int, rounds_trained int").write.mode("overwrite").parquet(
        f"{job_root(spark, data_dir)}/curves/symmetric_boosting_rounds"
    )
    return out.test_scores.select(prep.ROW_ID, LOANS.label, "score")


def predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of default of every prepared loan under the fitted LDA model."""
    stored = _stored(spark, data_dir)
    lm = linear.fit_lda(stored.train(), stored.features, LOANS.label)
    return stored.rows.select(prep.ROW_ID, prep.SPLIT, lm.probability().alias("score"))


def predict_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every prepared loan at the default cut-off (score > 0.5)."""
    scored = predict_proba(spark, data_dir)
    return scored.select(prep.ROW_ID, "score", (F.col("score") > 0.5).cast("int").alias("predicted"))


def _train(spark: SparkSession, data_dir: str, family) -> DataFrame:
    stored = _stored(spark, data_dir)
    return training.train_and_record(spark, stored, family, f"{job_root(spark, data_dir)}/tracker")


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, evaluate at 0.5 and record a class-weighted logistic regression run."""
    return _train(spark, data_dir, training.LOGISTIC)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, evaluate at the Youden cut-off and record a balanced random forest run."""
    return _train(spark, data_dir, training.FOREST)


def train_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, evaluate at the Youden cut-off and record a second-order boosting run."""
    return _train(spark, data_dir, training.PER_NODE_TREES)


def train_lda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, evaluate at 0.5 and record a linear discriminant analysis run."""
    return _train(spark, data_dir, training.LDA)


def train_symmetric_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit with early stopping, evaluate at the Youden cut-off and record a symmetric boosting run."""
    return _train(spark, data_dir, training.SYMMETRIC_TREES)


def train_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare once and run all five training jobs on the same stored rows."""
    stored = _stored(spark, data_dir)
    root = f"{job_root(spark, data_dir)}/tracker"
    return training.train_families(spark, stored, training.FAMILIES, root)


def out_of_time_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five families fitted on earlier applications, tuned on the next month's and tested on the latest."""
    return validation.out_of_time(drop_duplicate_rows(spark, data_dir), tables.loan_applications(spark, data_dir))


def tune_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strength of logistic regression's penalty by cross-validation; the winner is refitted, recorded and saved."""
    stored = _stored(spark, data_dir)
    found = cross_validate(stored.train(), stored.features, LOANS.label, (5e-5, 1e-4, 1e-3, 1e-2), {0: 1.0, 1: 7.0})
    rows = found.collect()
    training.record_tuned_logistic(spark, stored, rows, f"{job_root(spark, data_dir)}/tracker")
    return found


def retrain_with_new_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discriminant analysis with and without the delivered loans; the better one is promoted."""
    delivered = csv_lines.as_loan_columns(csv_lines.ingest(tables.loan_csv_lines(spark, data_dir)), LOANS.label)
    new = retraining.new_labelled_loans(delivered, tables.loan_records(spark, data_dir))
    return retraining.retrain(_stored(spark, data_dir), new, _registry(spark, data_dir))


def write_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared rows partitioned by split and count what was written."""
    stored = _written(spark, data_dir)
    return stored.rows.groupBy(prep.SPLIT, LOANS.label).agg(F.count(F.lit(1)).alias("rows"))


def load_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the written training and test rows back, features and label in one row."""
    return storage.stored_or_prepared(spark, data_dir).rows


def _content_key(columns: list[Column]) -> Column:
    """A hash of a row's values and of where its nulls stand, which a plain hash skips."""
    return F.xxhash64(*columns, *[c.isNull() for c in columns])


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a fitted LDA bundle, reload it and score the same raw test loans with both.

    Raw rows are matched to kept test rows by a hash of their cleaned content,
    so every spelling of a loan maps to the row it was deduplicated into.
    """

    stored = _stored(spark, data_dir)
    outcome = training.fit_lda(stored)
    path = f"{job_root(spark, data_dir)}/models/saved_lda"
    outcome.model.save(spark, path)
    outcome.model.save(spark, path)
    reloaded = LoanModel.load(spark, path)

    raw = tables.loan_records(spark, data_dir)
    content_key = _content_key(clean_exprs(raw, LOANS)).alias("__key")
    keyed_raw = raw.select("*", content_key)
    deduped = prep.deduplicated(raw).cache()
    test = prep.split_rows(deduped, LOANS).where(F.col(prep.SPLIT) == "test").drop(prep.SPLIT)
    keyed_test = test.select("*", _content_key([F.col(f"`{c}`") for c in test.columns]).alias("__key"))
    one_raw = keyed_raw.join(keyed_test.select("__key"), "__key", "left_semi").dropDuplicates(["__key"])
    before = outcome.model.score_raw(keyed_test, keep=["__key"]).select("__key", prep.ROW_ID, "score")
    after = reloaded.score_raw(one_raw, keep=["__key"]).select("__key", F.col("score").alias("reloaded_score"))
    return before.join(after, "__key", "left").select(prep.ROW_ID, "score", "reloaded_score")


# ---------------------------------------------------------------- delivered CSV files


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw CSV header name with its normalised name and file count."""
    return csv_lines.normalize_column_names(tables.loan_csv_lines(spark, data_dir))


def read_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every CSV data line as text under normalised header names."""
    return csv_lines.read_raw_csv(tables.loan_csv_lines(spark, data_dir), list(csv_lines.LOAN_CSV_TYPES))


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """One inferred type per normalised CSV column, from all delivered values."""
    raw = csv_lines.read_raw_csv(tables.loan_csv_lines(spark, data_dir), list(csv_lines.LOAN_CSV_TYPES))
    return csv_lines.infer_types(raw, list(csv_lines.LOAN_CSV_TYPES))


def ingest_loan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivered CSV lines as one typed loans table, written and read back."""
    typed = csv_lines.ingest(tables.loan_csv_lines(spark, data_dir))
    path = f"{job_root(spark, data_dir)}/ingested/loans"
    typed.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _registry(spark: SparkSession, data_dir: str) -> ModelRegistry:
    return ModelRegistry(spark, f"{job_root(spark, data_dir)}/tracker")


def _saved_lda(spark: SparkSession, data_dir: str, name: str) -> LoanModel:
    """An LDA model fitted on loan_records, saved and loaded again."""
    path = f"{job_root(spark, data_dir)}/models/{name}"
    training.fit_lda(_stored(spark, data_dir)).model.save(spark, path)
    return LoanModel.load(spark, path)


def _score_deliveries(spark: SparkSession, data_dir: str, model: LoanModel, target: str, extra: dict[str, Column]) -> DataFrame:
    """Every delivered CSV line scored and written by file, replacing earlier scores of the same files."""
    lines = tables.loan_csv_lines(spark, data_dir)
    rows = csv_lines.as_loan_columns(csv_lines.ingest(lines), LOANS.label)
    scored = model.score_raw(rows.drop(LOANS.label), keep=["file_name", "line_no"])
    out = scored.select("file_name", "line_no", F.col(prep.ROW_ID).alias(LOANS.id_col), *[c.alias(n) for n, c in extra.items()])
    path = f"{job_root(spark, data_dir)}/scores/{target}"
    runstore.upsert_partitions(out, path, "file_name")
    return spark.read.schema(out.schema).parquet(path).join(lines.select("file_name").distinct(), "file_name", "left_semi").select(out.columns)


def score_new_loans(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Score every delivered CSV line with the saved model of ``run_id``, or else with LDA fitted on loan_records."""
    model = _registry(spark, data_dir).load(run_id) if run_id else _saved_lda(spark, data_dir, "scoring_lda")
    return _score_deliveries(spark, data_dir, model, "new_loans", {"score": F.col("score")})


def score_with_best_model(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Score and judge every delivered CSV line with the saved model that ranks test loans best, or with that of ``run_id``.

    The five families are trained on loan_records if no saved models of these
    rows exist. A loan is predicted to default by the model's own rule: above
    0.5 for linear models, from the saved Youden cut-off on for tree models.
    """
    registry = _registry(spark, data_dir)
    if run_id is None:
        saved = training.saved_families(spark, _stored(spark, data_dir), registry.root)
        run_id = saved.orderBy(F.desc("roc_auc"), "model_name").first().run_id
    model = registry.load(run_id)
    facts = {"model_name": F.lit(registry.model_name(run_id)), "run_id": F.lit(run_id)}
    judged = {"score": F.col("score"), "predicted": model.predicted(F.col("score"))}
    return _score_deliveries(spark, data_dir, model, "best_model", facts | judged)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feature contributes to each family's saved model, its share and its rank within the model."""
    registry = _registry(spark, data_dir)
    saved = training.saved_families(spark, _stored(spark, data_dir), registry.root).collect()
    rows = [(r.model_name, f, float(v)) for r in saved for f, v in LoanModel.saved_importances(spark, registry.path(r.run_id)).items()]
    size, model = F.abs("importance"), Window.partitionBy("model_name")
    total = F.sum(size).over(model)
    return spark.createDataFrame(rows, "model_name string, feature string, importance double").select(
        "*",
        F.when(total > 0, size / total).otherwise(0.0).alias("share"),
        F.rank().over(model.orderBy(size.desc())).cast("int").alias("importance_rank"),
    )


# ---------------------------------------------------------------- streams


def stream_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-metric table kept current from the metric log read as a stream."""
    root = f"{job_root(spark, data_dir)}/streams/run_metrics"
    log = common.table_stream(spark, data_dir, tables.TRACKED_METRICS)
    streams.maintain_run_metrics(spark, log, tables.tracked_runs(spark, data_dir), f"{root}/table", f"{root}/checkpoint")
    return streams.read_run_metrics(spark, f"{root}/table")


def stream_run_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of every scoring run, maintained while scores arrive as a stream."""
    root = f"{job_root(spark, data_dir)}/streams/run_auc"
    scores = common.table_stream(spark, data_dir, tables.MODEL_SCORES)
    streams.maintain_run_auc(spark, scores, f"{root}/counts", f"{root}/auc", f"{root}/checkpoint")
    return streams.read_run_auc(spark, f"{root}/auc")


def stream_score_loans(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Delivered CSV lines scored as they arrive, each line once, with the saved model of ``run_id`` or else with LDA."""
    model = _registry(spark, data_dir).load(run_id) if run_id else _saved_lda(spark, data_dir, "streaming_lda")
    lines = common.table_stream(spark, data_dir, tables.LOAN_CSV_LINES)
    base = f"{job_root(spark, data_dir)}/streams/score_loans" + (f"-{run_id}" if run_id else "")
    streams.score_line_stream(spark, lines, model, f"{base}/scores", f"{base}/headers", f"{base}/checkpoint", LOANS.label)
    return streams.read_scored_lines(spark, f"{base}/scores")


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stability of the LDA score between its test rows and newly delivered loans, by reference decile."""
    stored = _stored(spark, data_dir)
    model = training.fit_lda(stored).model
    reference = model.score_prepared(stored.test())
    rows = csv_lines.as_loan_columns(csv_lines.ingest(tables.loan_csv_lines(spark, data_dir)), LOANS.label)
    current = model.score_raw(rows.drop(LOANS.label), keep=["file_name", "line_no"])
    return population_stability(reference, current, "score")
