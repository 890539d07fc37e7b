"""Readers for the input tables.

Each table is one Parquet dataset named ``<name>.parquet`` under an input
folder. Reads are lazy, so Catalyst prunes columns and pushes filters into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOAN_RECORDS = "loan_records"
LOAN_APPLICATIONS = "loan_applications"
LOAN_CSV_LINES = "loan_csv_lines"
MODEL_SCORES = "model_scores"
STAGED_MARGINS = "staged_margins"
TRACKED_RUNS = "tracked_runs"
TRACKED_PARAMS = "tracked_params"
TRACKED_METRICS = "tracked_metrics"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def loan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOAN_RECORDS)


def loan_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOAN_APPLICATIONS)


def loan_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOAN_CSV_LINES)


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODEL_SCORES)


def staged_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STAGED_MARGINS)


def tracked_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRACKED_RUNS)


def tracked_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRACKED_PARAMS)


def tracked_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRACKED_METRICS)
