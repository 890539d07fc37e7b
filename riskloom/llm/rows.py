"""Keys for rows whose ids may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.scratch import Scratch


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_key``, unique and ascending with ``doc_id``; rows without an id come last.

    Ids that are unique serve as keys themselves. Otherwise the rows are
    numbered and stored, so that a repeated task can't number them anew.
    """
    if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return docs.withColumn("row_key", F.col("doc_id").cast("long"))
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    return Scratch(docs.sparkSession, "rows").write(ordered.withColumn("row_key", F.monotonically_increasing_id()))
