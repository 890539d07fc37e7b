"""Storing prepared rows and reading them back for training.

Prepared rows are written as Parquet partitioned by ``split``, replacing any
earlier output. Spark writes task files to a staging area and publishes them
only at job commit, so a stopped write never leaves a half-visible result,
and a rerun overwrites whatever a stopped run left behind: there is always
exactly one complete copy. Reading back with a filter on ``split`` prunes the
other partition's files. The fitted levels and scaler are a row of the same
table in a partition of its own: they are published together with the rows that
they belong to, and new rows can be prepared the same way.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators.encoding import CategoryLevels
from riskloom.operators.scaling import ScalerStats
from riskloom.operators.schema import LOANS
from riskloom.plans import preparation as prep
from riskloom.session import job_root
from riskloom.sources import tables


#: Raise this when preparation changes what it writes, so that older copies are not used again.
PREPARATION_VERSION = 3
#: The partition with the fitted levels and scaler, as JSON in a column of the same name.
_FITTED = "fitted"


@dataclass
class StoredPreparation:
    rows: DataFrame
    levels: CategoryLevels
    scaler: ScalerStats
    features: list[str]
    path: str

    def train(self) -> DataFrame:
        return self.rows.where(F.col(prep.SPLIT) == "train")

    def test(self) -> DataFrame:
        return self.rows.where(F.col(prep.SPLIT) == "test")


def prepared_path(spark: SparkSession, data_dir: str) -> str:
    return f"{job_root(spark, data_dir)}/prepared"


def write_prepared(spark: SparkSession, prepared: prep.PreparedLoans, path: str) -> None:
    """Write rows partitioned by split, with the fitted levels and scaler, in one job."""
    fitted = {"levels": prepared.levels.to_json(), "scaler": prepared.scaler.to_json(), "features": prepared.features}
    note = spark.createDataFrame([(_FITTED, json.dumps(fitted))], f"{prep.SPLIT} string, {_FITTED} string").coalesce(1)
    table = prepared.rows.unionByName(note, allowMissingColumns=True)
    table.write.mode("overwrite").partitionBy(prep.SPLIT).parquet(f"{path}/rows")


def load_prepared(spark: SparkSession, path: str) -> StoredPreparation:
    """Read stored rows back with features and label in one row, in model order."""
    table = spark.read.parquet(f"{path}/rows")
    meta = json.loads(table.where(F.col(prep.SPLIT) == _FITTED).select(_FITTED).first()[0])
    features = list(meta["features"])
    rows = table.where(F.col(prep.SPLIT) != _FITTED).select(prep.ROW_ID, prep.SPLIT, *features, LOANS.label)
    return StoredPreparation(
        rows,
        CategoryLevels.from_json(meta["levels"]),
        ScalerStats.from_json(meta["scaler"]),
        features,
        path,
    )


def prepare_and_store(spark: SparkSession, data_dir: str, path: str | None = None) -> StoredPreparation:
    """Prepare loan_records from ``data_dir``, store the result and read it back."""
    path = path or prepared_path(spark, data_dir)
    prepared = prep.prepare_loans(tables.loan_records(spark, data_dir))
    try:
        write_prepared(spark, prepared, path)
    finally:
        prepared.release()
    return load_prepared(spark, path)


def input_fingerprint(raw: DataFrame) -> str:
    """A digest of the input rows: count and two seeded sums of row hashes (one pass)."""
    # A hash skips nulls, so where they stand is hashed too.
    cols = [F.col(f"`{c}`") for c in raw.columns] + [F.col(f"`{c}`").isNull() for c in raw.columns]
    r = raw.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(F.lit(1), *cols).cast("decimal(38,0)")).alias("a"),
        F.sum(F.xxhash64(F.lit(2), *cols).cast("decimal(38,0)")).alias("b"),
    ).collect()[0]
    text = f"{PREPARATION_VERSION}:{r['n']}:{r['a']}:{r['b']}:{','.join(raw.columns)}"
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def _load_or_prepare(spark: SparkSession, data_dir: str, path: str) -> StoredPreparation:
    try:
        return load_prepared(spark, path)
    except AnalysisException:
        return prepare_and_store(spark, data_dir, path)


def stored_or_prepared(spark: SparkSession, data_dir: str) -> StoredPreparation:
    """What the last write left, as it is; prepares and writes the rows only where there is nothing."""
    return _load_or_prepare(spark, data_dir, prepared_path(spark, data_dir))


def stored_for_training(spark: SparkSession, data_dir: str) -> StoredPreparation:
    """Prepared rows for model fitting, prepared once per distinct input content.

    The stored copy lives in a folder named by the input's fingerprint. Changed
    input gives a new fingerprint and a new copy, so training never reads rows
    prepared from other data.
    """
    fp = input_fingerprint(tables.loan_records(spark, data_dir))
    return _load_or_prepare(spark, data_dir, f"{job_root(spark, data_dir)}/prepared-{fp}")
