"""Preparation of raw loan rows into model-ready training and test rows.

Order of steps:

1. check that normalised column names do not collide, and rename;
2. clean every row (strip and lower-case text, map flags, NaN as null);
3. keep one of each set of equal cleaned rows (one shuffle; persisted,
   because every later step reads it);
4. learn category levels from all kept rows;
5. split 80/20 with exact per-class counts, seeded;
6. encode: numerics and flags as doubles, one indicator per kept level;
7. fit the scaler on training rows and standardise every row.

Only small summaries reach the driver: class counts, level lists, split
histograms and per-feature statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.text import normalize_name
from riskloom.operators.cleaning import drop_duplicate_rows
from riskloom.operators.encoding import CategoryLevels, fit_levels
from riskloom.operators.scaling import ScalerStats, apply_scaler, fit_scaler
from riskloom.operators.schema import LOANS, LoanSchema
from riskloom.operators.split import stratified_split

ROW_ID = "row_id"
SPLIT = "split"


def normalized_columns(df: DataFrame) -> DataFrame:
    """Rename columns to their normalised names; raise if two collide."""
    seen: dict[str, str] = {}
    for c in df.columns:
        n = normalize_name(c)
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {c!r} both normalise to {n!r}")
        seen[n] = c
    return df.toDF(*[normalize_name(c) for c in df.columns])


def feature_columns(levels: CategoryLevels, schema: LoanSchema = LOANS) -> list[str]:
    """Model feature order: numerics, flags, then indicators."""
    return schema.base_features + levels.indicator_names()


def encode_features(cleaned: DataFrame, levels: CategoryLevels, schema: LoanSchema = LOANS, extra: list[str] | None = None) -> DataFrame:
    """Cleaned rows as (row_id, [extra], features as double, label).

    Numerics are cast to double, flags become 1.0/0.0 and each kept level an
    indicator 1.0/0.0; nulls stay null except in indicators, where a null or
    unseen level gives 0.0.
    """
    cols = [F.col(f"`{schema.id_col}`").alias(ROW_ID)]
    cols += [F.col(f"`{c}`") for c in (extra or [])]
    cols += [F.col(f"`{c}`").cast("double").alias(c) for c in schema.base_features]
    for c, lv, name in levels.indicators():
        cols.append(F.when(F.col(f"`{c}`") == F.lit(lv), F.lit(1.0)).otherwise(F.lit(0.0)).alias(name))
    if schema.label in cleaned.columns:
        cols.append(F.col(f"`{schema.label}`"))
    return cleaned.select(*cols)


@dataclass
class PreparedLoans:
    """Scaled rows plus everything needed to prepare new rows the same way."""

    rows: DataFrame
    levels: CategoryLevels
    scaler: ScalerStats
    features: list[str]
    schema: LoanSchema
    deduped: DataFrame
    split: DataFrame

    def train(self) -> DataFrame:
        return self.rows.where(F.col(SPLIT) == "train")

    def test(self) -> DataFrame:
        return self.rows.where(F.col(SPLIT) == "test")

    def release(self) -> None:
        self.split.unpersist()
        self.deduped.unpersist()


def deduplicated(raw: DataFrame, schema: LoanSchema = LOANS) -> DataFrame:
    return drop_duplicate_rows(normalized_columns(raw), schema)


def split_rows(deduped: DataFrame, schema: LoanSchema = LOANS, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Deduplicated rows with a ``split`` column; the row key hashes every cleaned column."""
    return stratified_split(
        deduped, schema.label, schema.id_col, test_fraction=test_fraction, seed=seed, key_columns=deduped.columns
    )


def prepare_loans(
    raw: DataFrame, schema: LoanSchema = LOANS, seed: int = 42, test_fraction: float = 0.2
) -> PreparedLoans:
    """Run the whole preparation; the result is lazy apart from its small summaries."""
    deduped = deduplicated(raw, schema).persist(StorageLevel.MEMORY_AND_DISK)
    levels = fit_levels(deduped, schema.categoricals)
    # Persisted: the scaler fit and the final rows both read the split rows.
    split = split_rows(deduped, schema, seed, test_fraction).persist(StorageLevel.MEMORY_AND_DISK)
    features = feature_columns(levels, schema)
    encoded = encode_features(split, levels, schema, extra=[SPLIT])
    stats = fit_scaler(encoded.where(F.col(SPLIT) == "train"), features)
    scaled = apply_scaler(encoded, stats)
    return PreparedLoans(scaled, levels, stats, features, schema, deduped, split)
