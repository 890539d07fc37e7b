"""From raw documents to packed training sequences.

Each stage reads what the one before it kept. ``run`` writes every stage's
result as Parquet to the folder in ``spark.checkpoint.dir`` and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.packing import pack_documents
from riskloom.llm.quality_classifier import keep_good_texts
from riskloom.llm.quality_rules import keep_good_documents
from riskloom.llm.queries import training_labels
from riskloom.llm.rows import with_row_keys
from riskloom.llm.scratch import Scratch
from riskloom.llm.simhash_dedup import near_duplicate_groups
from riskloom.llm.substring_dedup import remove_repeated_passages
from riskloom.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return keep_good_documents(docs)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely of bad quality than of good, going by all labelled documents."""
    return keep_good_texts(docs, read_table(spark, data_dir, "documents"), training_labels(spark, data_dir, "quality"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, the one with the smallest id."""
    rows = with_row_keys(docs)
    groups = near_duplicate_groups(rows.select(F.col("row_key").alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row_key"))
    return rows.join(first, "row_key", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has."""
    kept = remove_repeated_passages(docs)
    changed = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return kept.withColumn("n_chars", changed).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 2,048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs, scratch = read_table(spark, data_dir, "documents"), Scratch(spark, "corpus")
    for _, stage in STAGES:
        docs = scratch.write(stage(spark, docs, data_dir))
    return docs
