"""Standardisation fitted on training rows only.

``fit_scaler`` is one aggregation (mean, population deviation and count per
feature) over the training rows; only one number triple per feature reaches
the driver. ``apply_scaler`` is a projection with those numbers as literals,
so it fuses with whatever produces the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class ScalerStats:
    """Per-feature mean and scale, in feature order."""

    features: list[str]
    mean: dict[str, float | None]
    scale: dict[str, float]
    count: dict[str, int]

    def to_json(self) -> dict:
        return {"features": self.features, "mean": self.mean, "scale": self.scale, "count": self.count}

    @classmethod
    def from_json(cls, data: dict) -> "ScalerStats":
        return cls(list(data["features"]), dict(data["mean"]), dict(data["scale"]), dict(data["count"]))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(
            [
                T.StructField("feature", T.StringType()),
                T.StructField("mean", T.DoubleType()),
                T.StructField("scale", T.DoubleType()),
                T.StructField("value_count", T.LongType()),
            ]
        )
        rows = [(f, self.mean[f], self.scale[f], self.count[f]) for f in self.features]
        return spark.createDataFrame(rows, schema)


def fit_scaler(train: DataFrame, features: list[str]) -> ScalerStats:
    """Mean and population standard deviation of each feature's non-null values.

    A feature whose deviation is 0 (constant, or a single value) gets scale 1.
    """
    aggs = []
    for i, f in enumerate(features):
        c = F.col(f"`{f}`").cast("double")
        aggs += [F.avg(c).alias(f"m{i}"), F.stddev_pop(c).alias(f"s{i}"), F.count(c).alias(f"n{i}")]
    row = train.agg(*aggs).collect()[0]
    mean, scale, count = {}, {}, {}
    for i, f in enumerate(features):
        mean[f] = row[f"m{i}"]
        sd = row[f"s{i}"]
        scale[f] = 1.0 if sd is None or sd == 0.0 else float(sd)
        count[f] = int(row[f"n{i}"])
    return ScalerStats(list(features), mean, scale, count)


def apply_scaler(df: DataFrame, stats: ScalerStats) -> DataFrame:
    """Replace every feature x by (x - mean) / scale; nulls stay null."""
    feats = set(stats.features)
    out = []
    for c in df.columns:
        if c in feats:
            m = stats.mean[c]
            expr = (F.col(f"`{c}`").cast("double") - F.lit(m if m is not None else None).cast("double")) / F.lit(
                stats.scale[c]
            )
            out.append(expr.alias(c))
        else:
            out.append(F.col(f"`{c}`"))
    return df.select(*out)
