"""Per-round loss curves from stored boosting margins, and the early-stopping rule.

A boosting run stores, for each evaluation row, the raw margin after every
round. ``logloss_curve`` explodes the margin arrays to (run, round) rows and
aggregates the weighted log loss; partial aggregation keeps a large run
spread over all tasks. ``early_stopping`` then works on the curve table,
which has one row per run and round (bounded by the round count, not by data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import log_loss

PATIENCE = 50
# Runs of these model names weight their evaluation rows by max(n_0, n_1) / n_c.
CLASS_WEIGHTED_MODELS = ("CatBoost_Optimal",)


def logloss_curve(margins: DataFrame, runs: DataFrame, weighted_models: tuple[str, ...] = CLASS_WEIGHTED_MODELS) -> DataFrame:
    """Log loss after every round, per run: sum(w * loss) / sum(w)."""
    model = runs.select("run_id", "model_name")
    y = F.col("y_true")
    counts = margins.groupBy("run_id").agg(
        F.count_if(y == 0).alias("__n0"), F.count_if(y == 1).alias("__n1")
    )
    top = F.greatest(F.col("__n0"), F.col("__n1")).cast("double")
    class_w = F.when(y == 1, top / F.col("__n1")).otherwise(top / F.col("__n0"))
    weighted = F.col("model_name").isin(*weighted_models)
    rows = (
        margins.join(counts, "run_id")
        .join(model, "run_id", "left")
        .select(
            "run_id",
            y.alias("y"),
            F.when(weighted, class_w).otherwise(F.lit(1.0)).alias("w"),
            F.posexplode("margins").alias("pos", "m"),
        )
    )
    loss = log_loss(F.col("y"), F.col("m").cast("double"))
    return rows.groupBy("run_id", (F.col("pos") + 1).cast("int").alias("round")).agg(
        (F.sum(F.col("w") * loss) / F.sum("w")).alias("logloss")
    )


def early_stopping(curve: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """Where training stops and which round is kept, per run.

    Round 1 is the first best; a round improves when its loss is strictly below
    the best so far. Training stops after the first round that is ``patience``
    rounds past the last improvement, or at the last round.
    """
    w = Window.partitionBy("run_id").orderBy("round")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c = curve.withColumn("__best_before", F.min("logloss").over(before))
    c = c.withColumn(
        "__improves", F.col("__best_before").isNull() | (F.col("logloss") < F.col("__best_before"))
    )
    c = c.withColumn("__last_imp", F.max(F.when(F.col("__improves"), F.col("round"))).over(upto))
    per_run = c.groupBy("run_id").agg(
        F.max("round").alias("rounds_available"),
        F.min(F.when(F.col("round") - F.col("__last_imp") >= patience, F.col("round"))).alias("__stop"),
        F.collect_list(F.struct("round", "logloss", "__last_imp")).alias("__rows"),
    )
    stop = F.coalesce(F.col("__stop"), F.col("rounds_available"))
    at_stop = F.filter(F.col("__rows"), lambda r: r["round"] == stop)[0]
    best_round = at_stop["__last_imp"]
    best_loss = F.filter(F.col("__rows"), lambda r: r["round"] == best_round)[0]["logloss"]
    return per_run.select(
        "run_id",
        F.col("rounds_available").cast("int"),
        stop.cast("int").alias("stopped_after"),
        best_round.cast("int").alias("best_round"),
        best_loss.alias("best_logloss"),
    )
