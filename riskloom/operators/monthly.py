"""Scoring runs followed over the months in which their loans were applied for.

All measures come from one table of counts by run, month and distinct score.
A run's counts are cut into ranges of scores. Each range is read once, for all
months together: it starts from what every month has above it and adds up its
own counts from the highest score down. A month is compared with the run's
first month and with all months before it, so nothing depends on later rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import safe_ratio
from riskloom.operators.evaluation import DEC, INF, clean_scores, score_counts, with_score_ranges

_GROUP = ["run_id", "month"]
_RANGE = ["run_id", "range"]
_FOUND = f"run_id string, month date, pairs {DEC}, shift double, lead {DEC}, cut double"


def _follow_range(rows: pa.Table, above: pa.Table) -> pa.Table:
    """What one range of a run's scores says about each month.

    ``rows`` has the counts inside the range. ``above`` has a row for every
    month of the run, with its counts at higher scores and in all. Returned are
    the month's share in its correctly ranked pairs (doubled), the largest
    distance from the first month, and the best cut-off of all earlier months
    with its lead, ``tp * N - fp * P``.
    """
    above = above.sort_by("month")
    months = above["month"].cast(pa.int32()).to_numpy()
    higher = np.stack([above["pos_above"].to_numpy(), above["neg_above"].to_numpy()], axis=1)
    totals = np.stack([above["pos_all"].to_numpy(), above["neg_all"].to_numpy()], axis=1)
    scores, at = np.unique(rows["score"].to_numpy(), return_inverse=True)
    scores, at = scores[::-1], len(scores) - 1 - at
    counts, month = np.stack([rows["pos"].to_numpy(), rows["neg"].to_numpy()]), rows["month"].cast(pa.int32()).to_numpy()
    # Products of counts stay exact: Python's integers take over where 64 bits end.
    exact = object if 2 * int(totals[:, 0].sum()) * int(totals[:, 1].sum()) >= 1 << 63 else np.int64
    earlier, first, found = np.zeros((2, len(scores)), np.int64), None, []
    for i, own_month in enumerate(months):
        of_month = month == own_month
        own = np.zeros_like(earlier)
        own[:, at[of_month]] = counts[:, of_month]
        tp, fp = own.cumsum(axis=1) + higher[i][:, None]
        share = (tp + fp) / totals[i].sum()
        first = share if first is None else first
        pairs = (own[1].astype(exact) * (2 * tp - own[0])).sum()
        before_tp, before_fp = earlier.cumsum(axis=1) + higher[:i].sum(axis=0)[:, None]
        before_p, before_n = totals[:i].sum(axis=0)
        lead = before_tp.astype(exact) * before_n - before_fp.astype(exact) * before_p
        best = int(lead.argmax())
        found.append((int(pairs), np.abs(share - first).max(), int(lead[best]), scores[best]))
        earlier += own
    pairs, shift, lead, cut = zip(*found, strict=True)
    decimal = pa.decimal128(38, 0)
    columns = [above["run_id"], above["month"], pa.array(pairs, decimal), pa.array(shift), pa.array(lead, decimal), pa.array(cut)]
    return pa.table(columns, ["run_id", "month", "pairs", "shift", "lead", "cut"])


def monthly_performance(scores: DataFrame, applications: DataFrame, range_rows: int = 200_000) -> DataFrame:
    """One row for each run and month of application that has scores.

    ``default_rate``, ``mean_score`` and ``roc_auc`` describe the month itself.
    ``score_shift`` is the largest distance between its score distribution and
    that of the run's first month. ``threshold`` is the Youden cut-off of all
    earlier months together, and ``precision`` and ``recall`` are what it gives
    this month. Repeated rows count once; rows without a score or a date are
    left out. The AUC is null in a month with one class, and so is the cut-off
    while earlier months lack one.

    A task holds one range of about ``range_rows`` distinct scores at a time,
    however many a run has.
    """
    dates = applications.where("applied_at IS NOT NULL").select("loan_id", F.trunc("applied_at", "month").alias("month"))
    rows = clean_scores(scores, ["run_id"]).where(~F.isnan("y_proba")).join(dates, "loan_id")
    counts = with_score_ranges(score_counts(rows, _GROUP), ["run_id"], range_rows, "range").persist(StorageLevel.MEMORY_AND_DISK)
    n = F.col("pos") + F.col("neg")
    months = counts.groupBy(*_GROUP).agg(
        F.sum(n).alias("loans"),
        (F.sum("pos") / F.sum(n)).alias("default_rate"),
        (F.sum(n * F.col("score")) / F.sum(n)).alias("mean_score"),
        F.sum("pos").alias("pos_all"),
        F.sum("neg").alias("neg_all"),
    )
    inside = counts.groupBy(*_RANGE, "month").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    higher = Window.partitionBy(*_GROUP).orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    every = inside.select(*_RANGE).distinct().join(months.select(*_GROUP, "pos_all", "neg_all"), "run_id").join(inside, [*_RANGE, "month"], "left")
    above = every.select(
        *_RANGE, "month", "pos_all", "neg_all", *[F.coalesce(F.sum(side).over(higher), F.lit(0)).alias(f"{side}_above") for side in ("pos", "neg")]
    )
    found = counts.groupBy(*_RANGE).cogroup(above.toDF(*above.columns).groupBy(*_RANGE)).applyInArrow(_follow_range, _FOUND)
    best = found.groupBy(*_GROUP).agg(
        F.sum("pairs").alias("pairs"), F.max("shift").alias("score_shift"), F.max(F.struct("lead", "cut")).alias("best")
    )
    before = Window.partitionBy("run_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    both_before = (F.sum("pos_all").over(before) > 0) & (F.sum("neg_all").over(before) > 0)
    all_pairs = F.lit(2.0) * F.col("pos_all").cast("double") * F.col("neg_all").cast("double")
    followed = months.withColumn("both_before", both_before).join(best, _GROUP).select(
        *_GROUP,
        "loans",
        "default_rate",
        "mean_score",
        F.when(all_pairs > 0, F.col("pairs").cast("double") / all_pairs).alias("roc_auc"),
        "score_shift",
        # Where no score leads, the cut-off lies above all of them.
        F.when(F.col("both_before"), F.when(F.col("best.lead") > 0, F.col("best.cut")).otherwise(F.lit(INF))).alias("threshold"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    hit = F.col("score") >= F.col("threshold")
    cuts = followed.where("threshold IS NOT NULL").select(*_GROUP, "threshold")
    judged = counts.join(F.broadcast(cuts), _GROUP).groupBy(*_GROUP).agg(
        F.sum(F.when(hit, F.col("pos")).otherwise(0)).alias("tp"), F.sum(F.when(hit, n).otherwise(0)).alias("hits"), F.sum("pos").alias("P")
    )
    judged = judged.select(*_GROUP, safe_ratio(F.col("tp"), F.col("hits")).alias("precision"), safe_ratio(F.col("tp"), F.col("P")).alias("recall"))
    return followed.join(judged, _GROUP, "left")
