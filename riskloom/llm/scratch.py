"""Intermediate tables on storage that driver and executors share.

Iterative jobs write each step as Parquet and read it back, so a lost
executor never has to repeat earlier steps. The folder is the one the cluster
names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import checkpoint_dir


class Scratch:
    """One run's intermediate tables; ``drop`` removes a table that this run wrote."""

    def __init__(self, spark: SparkSession, name: str):
        root = checkpoint_dir(spark)
        if not root:
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        self._spark = spark
        self._root = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
        self._written: dict[int, str] = {}

    def write(self, df: DataFrame) -> DataFrame:
        """Store ``df`` and return the stored copy."""
        path = f"{self._root}/{len(self._written)}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        stored = self._spark.read.schema(df.schema).parquet(path)
        self._written[id(stored)] = path
        stored._scratch_path = path
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Remove a table returned by ``write`` that nothing will read again."""
        path = getattr(stored, "_scratch_path", None)
        if path is None or path not in self._written.values():
            raise ValueError("not a table of this run")
        jvm = self._spark.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
