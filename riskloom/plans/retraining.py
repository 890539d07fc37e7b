"""Refitting the model in use when labelled loans are delivered, and promoting it if it is no worse."""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.text import strip_lower
from riskloom.operators.cleaning import drop_duplicate_rows
from riskloom.operators.evaluation import Evaluation
from riskloom.operators.models.linear import complete_rows
from riskloom.operators.scaling import ScalerStats, apply_scaler, fit_scaler
from riskloom.operators.schema import LOANS
from riskloom.plans import preparation as prep
from riskloom.plans import training
from riskloom.plans.registry import ModelRegistry
from riskloom.plans.storage import StoredPreparation

#: What a promoted model is in use for.
PURPOSE = "loan default"


def new_labelled_loans(delivered: DataFrame, known: DataFrame) -> DataFrame:
    """Cleaned delivered loans with a label of 0 or 1, each once, whose id is not among the ``known`` loans'."""
    cleaned = drop_duplicate_rows(delivered.select(LOANS.id_col, *LOANS.base_features, *LOANS.categoricals, LOANS.label))
    ids = known.select(strip_lower(F.col(LOANS.id_col)).alias(LOANS.id_col))
    return cleaned.where(F.col(LOANS.label).isin(0, 1)).join(ids, LOANS.id_col, "left_anti")


def _unscaled(rows: DataFrame, scaler: ScalerStats) -> DataFrame:
    return rows.withColumns({f: F.col(f"`{f}`") * scaler.scale[f] + F.lit(scaler.mean[f]) for f in scaler.features})


def retrain(stored: StoredPreparation, new_loans: DataFrame, registry: ModelRegistry) -> DataFrame:
    """One row for the ``current`` and the ``retrained`` discriminant analysis, judged on the same test rows.

    The retrained model also learns from ``new_loans`` (cleaned), under the
    current category levels and with a scaler of the enlarged training rows. It
    is promoted if its ROC AUC is at least the current model's. Both stay saved.
    """
    spark, features = registry.spark, stored.features
    own = [prep.ROW_ID, *features, LOANS.label]
    added = prep.encode_features(new_loans, stored.levels).select(own)
    enlarged = _unscaled(stored.train(), stored.scaler).select(own).union(added).persist()
    scaler = fit_scaler(enlarged, features)
    rows = apply_scaler(enlarged.withColumn(prep.SPLIT, F.lit("train")), scaler).unionByName(
        apply_scaler(_unscaled(stored.test(), stored.scaler), scaler)
    )
    contenders = {"current": stored, "retrained": replace(stored, rows=rows, scaler=scaler)}
    fitted = {name: training.fit_lda(source) for name, source in contenders.items()}
    scores = None
    for name, outcome in fitted.items():
        test = complete_rows(contenders[name].test(), features)
        scored = outcome.model.score_prepared(test).select(F.lit(name).alias("contender"), LOANS.label, "score")
        scores = scored if scores is None else scores.union(scored)
    auc = {r.contender: r.roc_auc for r in Evaluation(scores, ["contender"], label=LOANS.label, score="score", repeats=True).roc_auc().collect()}
    winner = "retrained" if auc["retrained"] >= auc["current"] else "current"
    tests, counts = stored.test().count(), {"current": stored.train().count(), "retrained": enlarged.count()}
    enlarged.unpersist()
    for name, outcome in fitted.items():
        run_id = uuid.uuid4().hex
        registry.save(outcome.model, training.LDA.model_name, run_id, auc[name], f"{stored.path}#{name}")
        if name == winner:
            promoted = run_id
    registry.promote(PURPOSE, promoted)
    table = [(name, counts[name], tests, auc[name], name == winner) for name in fitted]
    return spark.createDataFrame(table, "contender string, train_rows long, test_rows long, roc_auc double, promoted boolean")
