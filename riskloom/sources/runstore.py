"""Run-record tables on shared storage.

The tables are plain Parquet datasets:

* append-only tables (runs, parameters, metrics, loss curves) take only rows
  whose key is not stored yet, so re-running a job never duplicates rows;
* the summary table is partitioned by ``model_name`` and written with dynamic
  partition overwrite: a write replaces exactly the partitions of the model
  names it carries and leaves every other model's summary untouched. Spark's
  commit protocol publishes a partition only when the job commits, so a
  stopped job leaves the previous summary in place.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.operators.tracking import SUMMARY_COLUMNS
from riskloom.session import cut_lineage


def read_if_exists(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The table at ``path``, or None. With a ``schema``, partition values keep its types: run id ``007`` stays text."""
    try:
        found = spark.read.parquet(path)
        return found if schema is None else spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def append_new(spark: SparkSession, rows: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows whose key is not in the table yet (creating the table if needed)."""
    existing = read_if_exists(spark, path)
    fresh = rows if existing is None else rows.join(existing.select(*keys).distinct(), keys, "left_anti")
    fresh.write.mode("append").parquet(path)


def upsert_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace the partitions named in ``df`` and keep all others."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def upsert_summary(spark: SparkSession, summary: DataFrame, path: str) -> None:
    """Upsert summaries keyed by model name; of two runs the one with the later ``end_time`` stays, at a tie the larger run id."""
    rows = summary.select(*SUMMARY_COLUMNS, "end_time")
    stored = read_if_exists(spark, path, rows.schema)
    if stored is not None:
        before = stored.select("model_name", F.struct("end_time", "run_id").alias("stored"))
        rows = rows.join(before, "model_name", "left").where("stored IS NULL OR struct(end_time, run_id) >= stored").drop("stored")
        rows = cut_lineage(rows, "summary")
    upsert_partitions(rows, path, "model_name")


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*SUMMARY_COLUMNS)
