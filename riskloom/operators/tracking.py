"""Run records: long parameter and metric tables, summaries and comparisons.

An experiment tracker logs parameters and metrics per run. Metric logs are
messy: values are re-logged, rows arrive late and some repeat exactly. The
current value of a (run, metric) pair is the row with the greatest step,
then the latest ``logged_at``, then the larger value; it is one
``max(struct(...))`` aggregate, which combines map-side and ignores arrival
order. Joins to the run table go through Spark's planner; with AQE a small
run table is broadcast at run time and a large one is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Summary presets per model name: models evaluated at their own 0.5 cut-off
# log plain metric names; the others log the Youden cut-off and "_optimal" names.
DEFAULT_CUTOFF_MODELS = ("LogisticRegression", "LinearDiscriminantAnalysis")
DEFAULT_KEYS = {"roc_auc": "roc_auc", "accuracy": "accuracy", "precision": "precision", "recall": "recall", "f1": "f1_score"}
OPTIMAL_KEYS = {
    "threshold": "optimal_threshold",
    "roc_auc": "roc_auc_optimal",
    "accuracy": "accuracy_optimal",
    "precision": "precision_optimal",
    "recall": "recall_optimal",
    "f1": "f1_score_optimal",
}

SUMMARY_COLUMNS = ["model_name", "run_id", "threshold_method", "threshold", "roc_auc", "accuracy", "precision", "recall", "f1"]


def current_metrics(metrics: DataFrame) -> DataFrame:
    """One row per (run_id, metric_key): current value, its logged_at and the log row count."""
    best = F.max(F.struct(F.col("step"), F.col("logged_at"), F.col("metric_value"))).alias("cur")
    return metrics.groupBy("run_id", "metric_key").agg(best, F.count(F.lit(1)).alias("log_count")).select(
        "run_id",
        "metric_key",
        F.col("cur.metric_value").alias("metric_value"),
        F.col("cur.logged_at").alias("logged_at"),
        "log_count",
    )


def run_metrics(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Long metric table of tracked runs: current value per metric plus log count."""
    cur = current_metrics(metrics)
    return cur.join(runs.select("run_id", "experiment", "run_name"), "run_id").select(
        "run_id", "experiment", "run_name", "metric_key", "metric_value", "logged_at", "log_count"
    )


def run_params(runs: DataFrame, params: DataFrame) -> DataFrame:
    """Long parameter table of tracked runs, values exactly as logged.

    Rows repeated in the log collapse to one per (run, key).
    """
    p = params.select("run_id", "param_key", "param_value").dropDuplicates(["run_id", "param_key", "param_value"])
    return p.join(runs.select("run_id", "experiment", "run_name"), "run_id").select(
        "run_id", "experiment", "run_name", "param_key", "param_value"
    )


def latest_finished_runs(runs: DataFrame) -> DataFrame:
    """Per model_name, the FINISHED run with the latest end_time (tie: larger run_id)."""
    best = F.max(F.struct(F.col("end_time"), F.col("run_id"))).alias("b")
    return (
        runs.where(F.col("run_status") == "FINISHED")
        .groupBy("model_name")
        .agg(best)
        .select("model_name", F.col("b.run_id").alias("run_id"))
    )


def _pick(key: str) -> Column:
    return F.max(F.when(F.col("metric_key") == key, F.col("metric_value")))


def metrics_summary(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Headline summary per model name from its latest finished run.

    Default-cut-off models report threshold 0.5 and plain metric names; the
    others report the logged Youden cut-off and the ``_optimal`` metrics. A
    metric never logged gives null.
    """
    latest = latest_finished_runs(runs)
    keys = sorted(set(DEFAULT_KEYS.values()) | set(OPTIMAL_KEYS.values()))
    cur = current_metrics(metrics.where(F.col("metric_key").isin(*keys)))
    wide = cur.groupBy("run_id").agg(*[_pick(k).alias(k) for k in keys])
    joined = latest.join(wide, "run_id", "left")
    is_default = F.col("model_name").isin(*DEFAULT_CUTOFF_MODELS)

    def choose(field: str) -> Column:
        d = F.col(DEFAULT_KEYS[field]) if field in DEFAULT_KEYS else F.lit(0.5)
        return F.when(is_default, d).otherwise(F.col(OPTIMAL_KEYS[field]))

    return joined.select(
        "model_name",
        "run_id",
        F.when(is_default, F.lit("default")).otherwise(F.lit("optimal_youden")).alias("threshold_method"),
        F.when(is_default, F.lit(0.5)).otherwise(F.col(OPTIMAL_KEYS["threshold"])).alias("threshold"),
        *[choose(f).alias(f) for f in ("roc_auc", "accuracy", "precision", "recall", "f1")],
    )


def compare_models(summary: DataFrame) -> DataFrame:
    """Rank summaries by ROC AUC: 1 + number of models with a strictly higher AUC; nulls last.

    The rank window runs over the summary table (one row per model name).
    """
    w = Window.orderBy(F.col("roc_auc").desc_nulls_last())
    return summary.select(
        "model_name", "run_id", "threshold_method", "roc_auc", "f1", F.rank().over(w).cast("int").alias("auc_rank")
    )


def run_overview(runs: DataFrame, params: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every tracked run with status, duration, parameter/metric counts and headline AUC."""
    pc = params.groupBy("run_id").agg(F.count_distinct("param_key").alias("param_count"))
    cur = current_metrics(metrics)
    mc = cur.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("metric_count"),
        F.max(F.when(F.col("metric_key") == "roc_auc", F.col("metric_value"))).alias("__auc"),
        F.max(F.when(F.col("metric_key") == "roc_auc_optimal", F.col("metric_value"))).alias("__auc_opt"),
        F.max(F.col("metric_key") == "roc_auc").alias("__has_auc"),
    )
    dur = (F.unix_micros(F.col("end_time")) - F.unix_micros(F.col("start_time"))) / F.lit(1e6)
    return (
        runs.join(pc, "run_id", "left")
        .join(mc, "run_id", "left")
        .select(
            "run_id",
            "experiment",
            "model_name",
            "run_status",
            dur.alias("duration_seconds"),
            F.coalesce(F.col("param_count"), F.lit(0)).cast("bigint").alias("param_count"),
            F.coalesce(F.col("metric_count"), F.lit(0)).cast("bigint").alias("metric_count"),
            F.when(F.col("__has_auc"), F.col("__auc")).otherwise(F.col("__auc_opt")).alias("roc_auc"),
        )
    )


def headline_auc(metrics: DataFrame) -> DataFrame:
    """Per run: the current roc_auc, else the current roc_auc_optimal."""
    cur = current_metrics(metrics.where(F.col("metric_key").isin("roc_auc", "roc_auc_optimal")))
    return cur.groupBy("run_id").agg(
        F.coalesce(
            F.max(F.when(F.col("metric_key") == "roc_auc", F.col("metric_value"))),
            F.max(F.when(F.col("metric_key") == "roc_auc_optimal", F.col("metric_value"))),
        ).alias("logged_auc"),
        F.max(F.col("metric_key") == "roc_auc").alias("__has_auc"),
    )


def param_changes(runs: DataFrame, params: DataFrame) -> DataFrame:
    """Parameters whose logged value differs between reruns of one experiment.

    One row per (experiment, key, value) for keys with two or more distinct
    values, with the number of runs that logged each value.
    """
    rp = run_params(runs, params)
    per_value = rp.groupBy("experiment", "param_key", "param_value").agg(
        F.count_distinct("run_id").alias("run_count")
    )
    w = Window.partitionBy("experiment", "param_key")
    return (
        per_value.withColumn("__values", F.count(F.lit(1)).over(w))
        .where(F.col("__values") >= 2)
        .select("experiment", "param_key", "param_value", F.col("run_count").cast("bigint"))
    )
