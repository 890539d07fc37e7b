"""One-hot encoding with levels learned from the data.

Levels are the distinct non-null values of each category column, sorted by
code point; the first is dropped and every other level gets a boolean
indicator named ``<column>_<level>`` with each run of characters outside
``a-z0-9`` replaced by one underscore. A null value gives all false, and a
level unseen at fit time gives all false too.

Fitting is one aggregation over an unpivoted (column, level) view; only the
distinct levels reach the driver. Encoding is then a projection with literal comparisons.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.text import level_suffix, level_suffix_col
from riskloom.operators.schema import LOANS


def level_counts(df: DataFrame, columns: tuple[str, ...] = LOANS.categoricals) -> DataFrame:
    """(column_name, level, row_count) for every non-null level of each column."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("level")) for c in columns])
        ).alias("kv")
    ).select("kv.*")
    return long.where(F.col("level").isNotNull()).groupBy("column_name", "level").agg(
        F.count(F.lit(1)).alias("row_count")
    )


@dataclass
class CategoryLevels:
    """Fitted levels: for each column, its sorted levels (the first is dropped)."""

    columns: tuple[str, ...]
    levels: dict[str, list[str]] = field(default_factory=dict)

    def indicators(self) -> list[tuple[str, str, str]]:
        """(column, level, indicator name) for every kept level, in output order."""
        out = []
        for c in self.columns:
            for lv in self.levels.get(c, [])[1:]:
                out.append((c, lv, f"{c}_{level_suffix(lv)}"))
        return out

    def indicator_names(self) -> list[str]:
        return [name for _, _, name in self.indicators()]

    def to_json(self) -> dict:
        return {"columns": list(self.columns), "levels": self.levels}

    @classmethod
    def from_json(cls, data: dict) -> "CategoryLevels":
        return cls(tuple(data["columns"]), {k: list(v) for k, v in data["levels"].items()})


def fit_levels(df: DataFrame, columns: tuple[str, ...] = LOANS.categoricals) -> CategoryLevels:
    """Learn sorted levels per column from all rows of ``df``.

    Raises when two levels of one column give the same indicator name.
    """
    rows: dict[str, list[str]] = {}
    for r in level_counts(df, columns).select("column_name", "level").collect():
        rows.setdefault(r["column_name"], []).append(r["level"])
    levels: dict[str, list[str]] = {}
    for c in columns:
        # Spark sorts strings by UTF-8 bytes, which is code-point order; sort
        # again in Python to be explicit about the rule.
        lv = sorted(rows.get(c, []))
        names: dict[str, str] = {}
        for level in lv[1:]:
            name = f"{c}_{level_suffix(level)}"
            if name in names:
                raise ValueError(
                    f"levels {names[name]!r} and {level!r} of {c} both give indicator {name!r}"
                )
            names[name] = level
        levels[c] = lv
    return CategoryLevels(tuple(columns), levels)


def one_hot_encode(df: DataFrame, fitted: CategoryLevels, keep_source: bool = False) -> DataFrame:
    """Replace each category column by its indicators, appended after the other columns."""
    inds = [
        F.coalesce(F.col(f"`{c}`") == F.lit(lv), F.lit(False)).alias(name) for c, lv, name in fitted.indicators()
    ]
    base = [F.col(f"`{c}`") for c in df.columns if keep_source or c not in fitted.columns]
    return df.select(*base, *inds)


def category_levels_table(df: DataFrame, columns: tuple[str, ...] = LOANS.categoricals) -> DataFrame:
    """Fitted levels as a table: rank, dropped flag, indicator name and row count.

    The rank window runs over the small level table, partitioned by column, not
    over data rows.
    """
    from pyspark.sql import Window

    counts = level_counts(df, columns)
    # Code-point order: compare the UTF-8 bytes, which Spark's string order does.
    w = Window.partitionBy("column_name").orderBy(F.col("level"))
    ranked = counts.withColumn("level_rank", F.row_number().over(w).cast("int"))
    suffix = level_suffix_col(F.col("level"))
    return ranked.select(
        "column_name",
        "level",
        "level_rank",
        (F.col("level_rank") == 1).alias("dropped"),
        F.when(F.col("level_rank") > 1, F.concat(F.col("column_name"), F.lit("_"), suffix)).alias("indicator_name"),
        F.col("row_count").cast("bigint"),
    )
