"""Shared pieces of the streaming jobs: file streams, merges and runs.

Each streaming job keeps its progress (source offsets and operator state)
in a checkpoint folder, so a stopped job resumes where it stopped. Results
are written from ``foreachBatch`` in an idempotent way: a batch replayed
after a failure rewrites exactly the partitions it owns, so no row is lost
or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql import functions as F

from riskloom.session import cut_lineage
from riskloom.sources import tables
from riskloom.sources.runstore import read_if_exists


def file_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of ``data_dir``, a file or a folder of part files, read as a stream of arriving files."""
    path = tables.table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory():
        return file_stream(spark, path, schema)
    return file_stream(spark, data_dir, schema, file_glob=f"{name}.parquet")


def run_to_completion(
    writer: DataStreamWriter, batch_fn: Callable[[DataFrame, int], None], checkpoint: str
) -> None:
    """Process everything available now, then stop (progress kept in ``checkpoint``)."""
    q = writer.foreachBatch(batch_fn).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"streaming query failed: {q.exception()}")


def merge_partitions(
    spark: SparkSession, updates: DataFrame, path: str, partition_col: str, keys: list[str]
) -> None:
    """Upsert rows keyed by ``keys`` into a table partitioned by ``partition_col``.

    Only partitions named in ``updates`` are rewritten: their stored rows minus
    the updated keys, plus the updates. The merged rows are checkpointed
    before the write, so the write never reads the files it replaces.
    """
    existing = read_if_exists(spark, path, updates.schema)
    merged = updates
    if existing is not None:
        touched = updates.select(partition_col).distinct()
        keep = existing.join(touched, partition_col, "left_semi").join(updates.select(*keys), keys, "left_anti")
        merged = updates.unionByName(keep.select(*updates.columns))
    merged = cut_lineage(merged, "merge")
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's output as its own partition; a replay replaces it."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )
