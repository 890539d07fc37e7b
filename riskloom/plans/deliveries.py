"""Checking delivered CSV files before their loans enter training.

Every data line is judged on its own. Lines that preparation could not use are
set aside with their text and the reasons, so that whoever delivered them can
mend them; all others become typed loan rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.text import strip_lower, strip_text
from riskloom.operators.encoding import CategoryLevels
from riskloom.operators.schema import LOANS
from riskloom.sources import csv_lines

#: Columns that must hold numbers, under their names in delivered files.
NUMBERS = tuple(name for name, kind in csv_lines.LOAN_CSV_TYPES.items() if kind != "string" and name != "default")

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def number(text: Column) -> Column:
    """The finite decimal number that a text spells, white space around it aside, or null."""
    bare = strip_text(text)
    value = F.when(bare.rlike(_NUMBER), bare.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def rejection_reasons(levels: CategoryLevels) -> Column:
    """The reasons that hold for a parsed line, joined by commas; empty for a good line.

    ``extra_fields``: more fields than the header has. ``not_a_number``: a
    value of a numeric column is no number. ``unknown_level``: a category was
    never seen in training, whatever its case and white space. ``bad_label``:
    the label is missing or neither 0 nor 1.
    """

    def any_of(conditions: list[Column]) -> Column:
        return F.exists(F.array(*[F.coalesce(c, F.lit(False)) for c in conditions]), lambda c: c)

    reasons = {
        "extra_fields": F.col("extra_fields"),
        "not_a_number": any_of([F.col(c).isNotNull() & number(F.col(c)).isNull() for c in NUMBERS]),
        "unknown_level": any_of([~strip_lower(F.col(c)).isin(levels.levels[c]) for c in LOANS.categoricals]),
        "bad_label": ~F.coalesce(number(F.col("default")).isin(0.0, 1.0), F.lit(False)),
    }
    return F.array_join(F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in reasons.items()])), ",")


def validate_delivery(spark: SparkSession, folder: str, levels: CategoryLevels, output: str) -> DataFrame:
    """``file_name``, ``line_no``, ``accepted`` and ``reasons`` for each data line of the CSV files in ``folder``.

    Accepted lines are written as typed loans to ``<output>/loans`` and
    rejected ones, with text and reasons, to ``<output>/quarantine``; both
    replace what an earlier run left there. Raises if two header names of one
    file are the same once normalised.
    """
    lines = csv_lines.lines_from_files(spark, folder)
    csv_lines.check_header_collisions(lines)
    extra = csv_lines.field_count(F.col("line_text")) > F.size("names")
    parsed = csv_lines.parse_data_lines(
        lines.where("line_no > 1"),
        csv_lines.headers(lines),
        list(csv_lines.LOAN_CSV_TYPES),
        csv_lines.header_width(lines),
        keep=[F.col("line_text"), extra.alias("extra_fields")],
    )
    judged = parsed.withColumn("reasons", rejection_reasons(levels)).persist(StorageLevel.MEMORY_AND_DISK)
    good, bad = judged.where("reasons = ''"), judged.where("reasons != ''").select("file_name", "line_no", "line_text", "reasons")
    numbers = {c: number(F.col(c)).cast("string") for c in (*NUMBERS, "default")}
    csv_lines.type_columns(good.withColumns(numbers)).write.mode("overwrite").parquet(f"{output}/loans")
    bad.write.mode("overwrite").parquet(f"{output}/quarantine")
    judged.unpersist()
    loans = spark.read.parquet(f"{output}/loans").select("file_name", "line_no", F.lit(True).alias("accepted"), F.lit("").alias("reasons"))
    rejected = spark.read.schema(bad.schema).parquet(f"{output}/quarantine")
    return loans.union(rejected.select("file_name", "line_no", F.lit(False), "reasons"))
