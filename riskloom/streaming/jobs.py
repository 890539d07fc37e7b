"""Streaming versions of the incremental jobs.

* Run metrics: the tracker's metric log arrives as a stream. A streaming
  aggregation keeps, per (run, metric), the row with the greatest step, then
  latest logged_at, then larger value, so late and repeated rows never
  replace a newer value; each micro-batch upserts the changed pairs.
* Run AUC: scores arrive as a stream. Streaming deduplication drops exact
  repeats however far apart; a streaming aggregation keeps positive and
  negative counts per (run, score). Each micro-batch merges the changed
  counts into a per-run count table and recomputes the exact AUC of the
  runs it touched from that table.
* Scoring lines: CSV lines arrive as a stream. Header lines are stored per
  file; data lines are parsed against their file's stored header, cleaned,
  encoded, scaled and scored with a saved model bundle. Each micro-batch
  writes its own partition, so a replayed batch replaces its earlier output
  and no line is scored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.evaluation import auc_from_points, roc_points
from riskloom.sources import csv_lines
from riskloom.sources.runstore import read_if_exists
from riskloom.streaming.common import merge_partitions, run_to_completion, write_batch_partition

RUN_METRIC_COLUMNS = ["run_id", "experiment", "run_name", "metric_key", "metric_value", "logged_at"]


def maintain_run_metrics(spark: SparkSession, metric_stream: DataFrame, runs: DataFrame, table: str, checkpoint: str) -> None:
    """Keep ``table`` (partitioned by run_id) holding the current value of every run metric."""
    current = metric_stream.groupBy("run_id", "metric_key").agg(
        F.max(F.struct("step", "logged_at", "metric_value")).alias("cur")
    )
    run_names = runs.select("run_id", "experiment", "run_name")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.join(run_names, "run_id").select(
            "run_id", "experiment", "run_name", "metric_key",
            F.col("cur.metric_value").alias("metric_value"), F.col("cur.logged_at").alias("logged_at"),
        )
        merge_partitions(spark, rows, table, "run_id", ["run_id", "metric_key"])

    run_to_completion(current.writeStream.outputMode("update"), upsert, checkpoint)


def read_run_metrics(spark: SparkSession, table: str) -> DataFrame:
    schema = "run_id string, experiment string, run_name string, metric_key string, metric_value double, logged_at timestamp"
    df = read_if_exists(spark, table, schema)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.select(*RUN_METRIC_COLUMNS)


def maintain_run_auc(spark: SparkSession, score_stream: DataFrame, counts_table: str, auc_table: str, checkpoint: str) -> None:
    """Keep per-(run, score) counts and every two-class run's exact AUC current."""
    y = F.col("y_true").cast("long")
    counts = (
        score_stream.dropDuplicates(["run_id", "loan_id", "y_true", "y_proba"])
        .where(F.col("y_proba").isNotNull())
        .groupBy("run_id", F.col("y_proba").alias("score"))
        .agg(F.sum(y).alias("pos"), (F.count(F.lit(1)) - F.sum(y)).alias("neg"))
    )

    def update(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            merge_partitions(spark, batch, counts_table, "run_id", ["run_id", "score"])
            touched = batch.select("run_id").distinct()
            stored = spark.read.schema(batch.schema).parquet(counts_table).join(touched, "run_id", "left_semi")
            auc = auc_from_points(roc_points(stored.select("run_id", "score", "pos", "neg"), ["run_id"]), ["run_id"])
            if auc.take(1):
                (
                    auc.write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("run_id")
                    .parquet(auc_table)
                )
        finally:
            batch.unpersist()

    run_to_completion(counts.writeStream.outputMode("update"), update, checkpoint)


def read_run_auc(spark: SparkSession, auc_table: str) -> DataFrame:
    schema = "run_id string, positives bigint, negatives bigint, roc_auc double"
    df = read_if_exists(spark, auc_table, schema)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.select("run_id", "positives", "negatives", "roc_auc")


def score_line_stream(spark: SparkSession, line_stream: DataFrame, model, out_table: str, header_table: str, checkpoint: str, label: str = "defaulted") -> None:
    """Score arriving CSV data lines with ``model`` (a saved loan model bundle)."""
    names = list(csv_lines.LOAN_CSV_TYPES)

    def score(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            csv_lines.check_header_collisions(batch)
            write_batch_partition(csv_lines.headers(batch), header_table, batch_id)
            stored_headers = read_if_exists(spark, header_table)
            if stored_headers is None:
                return
            file_headers = stored_headers.select("file_name", "names")
            width = file_headers.agg(F.max(F.size("names")).alias("w")).collect()[0]["w"] or 0
            data = batch.where(F.col("line_no") > 1)
            typed = csv_lines.type_columns(csv_lines.parse_data_lines(data, file_headers, names, width))
            rows = csv_lines.as_loan_columns(typed, label).drop(label)
            scored = model.score_raw(rows, keep=["file_name", "line_no"]).select(
                "file_name", "line_no", F.col("row_id").alias("loan_id"), "score"
            )
            write_batch_partition(scored, out_table, batch_id)
        finally:
            batch.unpersist()

    run_to_completion(line_stream.writeStream.outputMode("append"), score, checkpoint)


def read_scored_lines(spark: SparkSession, out_table: str) -> DataFrame:
    df = read_if_exists(spark, out_table)
    if df is None:
        return spark.createDataFrame([], "file_name string, line_no bigint, loan_id string, score double")
    return df.select("file_name", "line_no", "loan_id", "score")
