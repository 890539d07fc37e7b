"""Cleaning and deduplication of raw loan rows.

All rules are single ``select`` projections over built-in expressions, so a
whole cleaning step fuses into one code-generated stage with the scan.
Deduplication is one hash aggregate: partial aggregation on each partition
collapses repeated rows before the shuffle, so even a duplicate group that
holds a large share of the table sends at most one row per partition.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.numeric import nan_to_null
from riskloom.functions.text import strip_lower
from riskloom.operators.schema import LOANS, LoanSchema


def _is_string(field: T.StructField) -> bool:
    return isinstance(field.dataType, T.StringType)


def _is_floating(field: T.StructField) -> bool:
    return isinstance(field.dataType, (T.DoubleType, T.FloatType))


def normalize_strings(df: DataFrame) -> DataFrame:
    """Strip surrounding Unicode white space from, and lower-case, every text column.

    Other columns pass through untouched (NaN stays NaN). Idempotent.
    """
    cols = [
        strip_lower(F.col(f"`{f.name}`")).alias(f.name) if _is_string(f) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return df.select(*cols)


def flag_value(c: Column) -> Column:
    """'yes' gives true, 'no' gives false, anything else (and null) gives null.

    Case and surrounding white space never matter.
    """
    v = strip_lower(c)
    return F.when(v == "yes", F.lit(True)).when(v == "no", F.lit(False))


def map_flags(df: DataFrame, flags: tuple[str, ...] = LOANS.flags) -> DataFrame:
    """Replace each yes/no flag column by a boolean, in place."""
    flag_set = set(flags)
    missing = flag_set - set(df.columns)
    if missing:
        raise ValueError(f"flag columns not found: {sorted(missing)}")
    return df.select(
        *[flag_value(F.col(f"`{c}`")).alias(c) if c in flag_set else F.col(f"`{c}`") for c in df.columns]
    )


def clean_exprs(df: DataFrame, schema: LoanSchema = LOANS) -> list[Column]:
    """One cleaning expression per column of ``df``, in column order.

    Flags that are already boolean pass through, so cleaning is idempotent.
    """
    flag_set = set(schema.flags)
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in flag_set and isinstance(f.dataType, T.BooleanType):
            out.append(c)
        elif f.name in flag_set:
            out.append(flag_value(c))
        elif _is_string(f):
            out.append(strip_lower(c))
        elif _is_floating(f):
            out.append(nan_to_null(c))
        else:
            out.append(c)
    return out


def clean_rows(df: DataFrame, schema: LoanSchema = LOANS, untouched: Collection[str] = ()) -> DataFrame:
    """Normalise text, map flags and read NaN as null, keeping every row and all ``untouched`` columns as they are."""
    cleaned = zip(clean_exprs(df, schema), df.columns, strict=True)
    return df.select(*[F.col(f"`{n}`") if n in untouched else e.alias(n) for e, n in cleaned])


def drop_duplicate_rows(df: DataFrame, schema: LoanSchema = LOANS) -> DataFrame:
    """Distinct cleaned rows: rows equal in every cleaned column (nulls equal) collapse.

    Rows that differ only in case or padding collapse; rows that differ only in
    the identifier both stay.
    """
    return clean_rows(df, schema).dropDuplicates()


def drop_if_present(df: DataFrame, column: str = LOANS.id_col) -> DataFrame:
    """Drop a column when it exists; otherwise return the input unchanged.

    Every row is kept, even rows that become equal without the column.
    """
    return df.drop(column) if column in df.columns else df


def duplicate_row_groups(raw: DataFrame, schema: LoanSchema = LOANS) -> DataFrame:
    """Groups of raw rows that deduplication merges into one cleaned row.

    One row per group of two or more raw rows: the cleaned identifier, the
    number of raw rows and the number of distinct raw spellings (exact repeats
    count once, NaN equals NaN). Two aggregations, both partially aggregated
    before their shuffle, so a hot group costs one row per partition.
    """
    clean_names = [f"__c{i}" for i in range(len(raw.columns))]
    raw_names = [f"__r{i}" for i in range(len(raw.columns))]
    paired = raw.select(
        *[e.alias(n) for e, n in zip(clean_exprs(raw, schema), clean_names)],
        *[F.col(f"`{c}`").alias(n) for c, n in zip(raw.columns, raw_names)],
    )
    spelled = paired.groupBy(*clean_names, *raw_names).agg(F.count(F.lit(1)).alias("n"))
    id_idx = raw.columns.index(schema.id_col)
    groups = spelled.groupBy(*clean_names).agg(
        F.sum("n").alias("raw_rows"), F.count(F.lit(1)).alias("raw_variants")
    )
    return groups.where(F.col("raw_rows") >= 2).select(
        F.col(clean_names[id_idx]).alias(schema.id_col), "raw_rows", "raw_variants"
    )


def unmapped_flag_values(raw: DataFrame, flags: tuple[str, ...] = LOANS.flags) -> DataFrame:
    """Raw flag values that map to null, with how many rows hold each.

    One row per flag column and distinct raw value (verbatim; null is its own
    value) that is neither 'yes' nor 'no' after normalisation.
    """
    long = raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("raw_value")) for c in flags])
        ).alias("kv")
    ).select("kv.*")
    return (
        long.where(flag_value(F.col("raw_value")).isNull())
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def loan_column_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: rows, nulls, NaN values and distinct non-null, non-NaN values.

    The table is unpivoted to (column, value) pairs and aggregated twice; both
    aggregations combine map-side, so frequent values never pile up in one task.
    Text is compared verbatim; numbers are compared by value.
    """
    entries = []
    for f in raw.schema.fields:
        c = F.col(f"`{f.name}`")
        is_nan = F.isnan(c) if _is_floating(f) else F.lit(False)
        # Values are carried as text for one uniform column; doubles use their
        # exact shortest representation, so distinct numbers stay distinct.
        value = F.when(c.isNotNull() & ~is_nan, c.cast("string"))
        entries.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                value.alias("value"),
                c.isNull().alias("is_null"),
                is_nan.alias("is_nan"),
            )
        )
    long = raw.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    per_value = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_null")).alias("nulls"),
        F.count_if(F.col("is_nan")).alias("nans"),
    )
    prof = per_value.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum("nulls").alias("null_count"),
        F.sum("nans").alias("nan_count"),
        F.count("value").alias("distinct_values"),
    )
    return prof.select(
        "column_name",
        F.col("row_count").cast("bigint"),
        F.col("null_count").cast("bigint"),
        F.col("nan_count").cast("bigint"),
        F.col("distinct_values").cast("bigint"),
    )
