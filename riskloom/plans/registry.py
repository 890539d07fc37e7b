"""Saved models by run, with what they were trained on and how well they did.

A run's model lies in ``models/<run_id>`` under the tracker folder; the
``registry`` table names every run with its family, its test ROC AUC and the
prepared rows it was fitted on. The ``promotions`` table tells which run is in
use for a purpose: the latest row counts. Both tables only ever grow by whole
files that Spark publishes at once, so a reader sees the old state or the new
one, and replaced models stay loadable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.plans.modeling import LoanModel
from riskloom.sources.runstore import read_if_exists

_RUNS = "model_name string, run_id string, roc_auc double, prepared string, saved_at timestamp"
_PROMOTIONS = "purpose string, run_id string, promoted_at timestamp"


class ModelRegistry:
    """The models saved under one tracker folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, run_id: str) -> str:
        return f"{self.root}/models/{run_id}"

    def save(self, model: LoanModel, model_name: str, run_id: str, roc_auc: float | None, prepared: str) -> None:
        """Save a run's model; ``prepared`` names the rows that it was fitted on."""
        model.save(self.spark, self.path(run_id))
        row = (model_name, run_id, roc_auc, prepared, dt.datetime.now(dt.timezone.utc))
        self.spark.createDataFrame([row], _RUNS).coalesce(1).write.mode("append").parquet(f"{self.root}/registry")

    def load(self, run_id: str) -> LoanModel:
        return LoanModel.load(self.spark, self.path(run_id))

    def latest(self, prepared: str) -> DataFrame:
        """The last saved run of each family that was fitted on these rows."""
        runs = read_if_exists(self.spark, f"{self.root}/registry")
        if runs is None:
            return self.spark.createDataFrame([], _RUNS)
        newest = Window.partitionBy("model_name").orderBy(F.desc("saved_at"), F.desc("run_id"))
        return runs.where(F.col("prepared") == prepared).withColumn("n", F.row_number().over(newest)).where("n = 1").drop("n")

    def model_name(self, run_id: str) -> str:
        found = self.spark.read.parquet(f"{self.root}/registry").where(F.col("run_id") == run_id).select("model_name").first()
        if found is None:
            raise ValueError(f"no saved model of run {run_id!r}")
        return found.model_name

    def promote(self, purpose: str, run_id: str) -> None:
        """Put a saved run in use for ``purpose``; the one before stays saved."""
        row = (purpose, run_id, dt.datetime.now(dt.timezone.utc))
        self.spark.createDataFrame([row], _PROMOTIONS).coalesce(1).write.mode("append").parquet(f"{self.root}/promotions")

    def current(self, purpose: str) -> str | None:
        """The run in use for ``purpose``."""
        rows = read_if_exists(self.spark, f"{self.root}/promotions")
        last = rows and rows.where(F.col("purpose") == purpose).orderBy(F.desc("promoted_at")).first()
        return last.run_id if last else None
