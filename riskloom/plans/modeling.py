"""A fitted model together with the preparation it needs: one saved bundle.

A bundle holds the category levels, the scaler statistics and one of three
model kinds (linear, MLlib forest, boosted trees). ``score_raw`` applies the
training run's cleaning, encoding (an unseen level gives all zeros) and
scaling to raw loan rows and scores them, so new deliveries are scored
exactly like the training rows. Bundles are saved as a folder: a one-row
JSON table with levels, scaler and (for linear and tree models) the fitted
parameters, plus the MLlib model folder for forests. Saving again to the
same place replaces the earlier copy.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from riskloom.operators.cleaning import clean_rows
from riskloom.operators.encoding import CategoryLevels
from riskloom.operators.models.boosting import TreeEnsemble
from riskloom.operators.models.forest import forest_importances, score_forest
from riskloom.operators.models.linear import LinearModel
from riskloom.operators.scaling import ScalerStats, apply_scaler
from riskloom.operators.schema import LOANS, LoanSchema
from riskloom.plans.preparation import encode_features


@dataclass
class LoanModel:
    kind: str
    features: list[str]
    levels: CategoryLevels
    scaler: ScalerStats
    linear: LinearModel | None = None
    trees: TreeEnsemble | None = None
    forest: RandomForestClassificationModel | None = None
    schema: LoanSchema = LOANS
    #: Loans are predicted to default above this score; with ``inclusive``, from it on.
    threshold: float = 0.5
    inclusive: bool = False

    def score_prepared(self, df: DataFrame, score_col: str = "score") -> DataFrame:
        """Score rows that already hold the scaled features."""
        if self.kind == "linear":
            return df.withColumn(score_col, self.linear.probability())
        if self.kind == "trees":
            return self.trees.score(df, score_col)
        if self.kind == "forest":
            return score_forest(self.forest, df, self.features, score_col)
        raise ValueError(f"unknown model kind {self.kind!r}")

    def prepare_raw(self, raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Clean, encode with the saved levels and scale with the saved statistics; ``keep`` passes through unchanged."""
        cleaned = clean_rows(raw, self.schema, untouched=keep or ())
        encoded = encode_features(cleaned, self.levels, self.schema, extra=keep)
        return apply_scaler(encoded, self.scaler)

    def score_raw(self, raw: DataFrame, keep: list[str] | None = None, score_col: str = "score") -> DataFrame:
        """Score raw loan rows: (row_id, keep..., features..., score)."""
        return self.score_prepared(self.prepare_raw(raw, keep), score_col)

    def predicted(self, score: Column) -> Column:
        """1 or 0 by the model's own rule; null where it gives no score."""
        return (score >= self.threshold if self.inclusive else score > self.threshold).cast("int")

    def save(self, spark: SparkSession, path: str) -> None:
        meta = {
            "threshold": self.threshold,
            "inclusive": self.inclusive,
            "kind": self.kind,
            "features": self.features,
            "levels": self.levels.to_json(),
            "scaler": self.scaler.to_json(),
            "linear": self.linear.to_json() if self.linear else None,
            "trees": self.trees.to_json() if self.trees else None,
        }
        schema = T.StructType([T.StructField("meta", T.StringType())])
        spark.createDataFrame([(json.dumps(meta),)], schema).coalesce(1).write.mode("overwrite").json(f"{path}/meta")
        if self.forest is not None:
            self.forest.write().overwrite().save(f"{path}/forest")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LoanModel":
        meta = json.loads(spark.read.json(f"{path}/meta").collect()[0]["meta"])
        forest = RandomForestClassificationModel.load(f"{path}/forest") if meta["kind"] == "forest" else None
        return cls(
            meta["kind"],
            list(meta["features"]),
            CategoryLevels.from_json(meta["levels"]),
            ScalerStats.from_json(meta["scaler"]),
            LinearModel.from_json(meta["linear"]) if meta["linear"] else None,
            TreeEnsemble.from_json(meta["trees"]) if meta["trees"] else None,
            forest,
            threshold=float(meta.get("threshold", 0.5)),
            inclusive=bool(meta.get("inclusive", False)),
        )

    @classmethod
    def saved_importances(cls, spark: SparkSession, path: str) -> dict[str, float]:
        """What each feature contributes to a saved model: its coefficient if linear, else the summed gain of its splits."""
        model = cls.load(spark, path)
        if model.kind == "forest":
            return forest_importances(spark, f"{path}/forest", model.features)
        if model.kind == "trees":
            return model.trees.importances()
        return dict(zip(model.linear.features, model.linear.coefficients, strict=True))
