"""Class-balanced random forest on MLlib.

MLlib grows all trees of the forest together, level by level, with one
aggregation of binned class statistics per group of nodes, so the whole fit
is a few distributed passes. Each tree sees every training row (no
bootstrap); randomness comes from the features drawn at each split.

Missing feature values go to the low side of every split: they are encoded
as a sentinel below any standardised value before assembling vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MISSING_SENTINEL = -1.0e9
#: Rows that one task of a pass reads, about; MLlib holds some 600 bytes for each with 50 trees.
TASK_ROWS = 500_000


@dataclass(frozen=True)
class ForestParams:
    n_trees: int = 50
    max_depth: int = 8
    min_rows_per_leaf: int = 10
    feature_fraction: float = 0.3
    max_bins: int = 128
    seed: int = 42
    # Larger node groups per pass, and cached node ids so deep levels do not
    # re-walk every tree for every row.
    max_memory_mb: int = 1024
    cache_node_ids: bool = True


# 50 trees, depth 8, at least 10 rows per leaf, 30% of features per split, no bootstrap.
FOREST_PRESET = ForestParams()


def features_per_split(n_features: int, fraction: float) -> int:
    """Features drawn at each split: the fraction of the feature count, rounded down, at least 1."""
    return max(1, int(fraction * n_features))


def assemble(df: DataFrame, features: list[str], out: str = "__features") -> DataFrame:
    filled = df.select(
        "*", *[F.coalesce(F.col(f"`{f}`").cast("double"), F.lit(MISSING_SENTINEL)).alias(f"__v{i}") for i, f in enumerate(features)]
    )
    vec = VectorAssembler(inputCols=[f"__v{i}" for i in range(len(features))], outputCol=out)
    return vec.transform(filled).drop(*[f"__v{i}" for i in range(len(features))])


def in_even_shares(rows: DataFrame) -> DataFrame:
    """``rows`` in partitions of about ``TASK_ROWS``, always the same ones; few rows stay where they are."""
    n = rows.count()
    if n <= TASK_ROWS:
        return rows
    shares = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(n / TASK_ROWS))
    key = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])
    return rows.withColumn("__key", key).repartition(shares, "__key").sortWithinPartitions("__key").drop("__key")


def fit_forest(train: DataFrame, features: list[str], label: str, weight_col: str, params: ForestParams = FOREST_PRESET) -> RandomForestClassificationModel:
    rf = RandomForestClassifier(
        featuresCol="__features",
        labelCol="__label",
        weightCol=weight_col,
        numTrees=params.n_trees,
        maxDepth=params.max_depth,
        minInstancesPerNode=params.min_rows_per_leaf,
        featureSubsetStrategy=str(features_per_split(len(features), params.feature_fraction)),
        bootstrap=False,
        subsamplingRate=1.0,
        maxBins=params.max_bins,
        seed=params.seed,
        impurity="gini",
        maxMemoryInMB=params.max_memory_mb,
        cacheNodeIds=params.cache_node_ids,
    )
    data = assemble(in_even_shares(train).withColumn("__label", F.col(label).cast("double")), features)
    return rf.fit(data)


def score_forest(model: RandomForestClassificationModel, df: DataFrame, features: list[str], score_col: str = "score") -> DataFrame:
    """Mean over trees of the leaf's weighted class-1 share, per row."""
    scored = model.transform(assemble(df, features))
    return scored.withColumn(score_col, vector_to_array(F.col(model.getProbabilityCol()))[1]).drop(
        "__features", model.getRawPredictionCol(), model.getProbabilityCol(), model.getPredictionCol()
    )


def forest_importances(spark: SparkSession, path: str, features: list[str]) -> dict[str, float]:
    """The summed gain of all splits on each feature of a saved forest.

    A split's gain is the weight of its node's rows times the drop in their impurity.
    """
    node = spark.read.parquet(f"{path}/data").select("nodeData.*").where("leftChild >= 0")
    weight = F.aggregate("impurityStats", F.lit(0.0), lambda total, w: total + w)
    rows = node.groupBy(F.col("split.featureIndex").alias("f")).agg(F.sum(weight * F.col("gain")).alias("gain")).collect()
    return dict.fromkeys(features, 0.0) | {features[row.f]: row.gain for row in rows}
