"""Exact ROC curves, AUC, Youden cut-offs and class-1 metrics, per group.

Every function works on many scoring runs at once (``group`` columns), so one
pass evaluates all runs.

Rows: identical repeated rows count once, rows with a null score are left
out, and groups left with a single class are left out of curve-based results
(their AUC is undefined).

Exact curves need cumulative counts in descending score order. A window
partitioned by run alone would put a whole run in one task, and one run may
hold a large share of all rows. Instead, a hash picks about one distinct score
in ``range_rows`` as a bound, so a run has as many score ranges as its size
needs. Running sums are taken within (run, range) and each range adds the total
of all higher ranges, from a small per-range table. Counts are integers end to
end; AUC and the Youden criterion use exact decimal arithmetic.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import safe_ratio

INF = float("inf")
DEC = "decimal(38,0)"


def _cols(names: list[str]) -> list[Column]:
    return [F.col(f"`{c}`") for c in names]


def clean_scores(
    scores: DataFrame,
    group: list[str],
    label: str = "y_true",
    score: str = "y_proba",
    id_col: str | None = "loan_id",
    repeats: bool = False,
) -> DataFrame:
    """Drop rows without a score and, unless ``repeats`` count, exact repeats."""
    if repeats:
        return scores.select(*_cols([*group, label, score])).where(F.col(score).isNotNull())
    keep = group + ([id_col] if id_col else []) + [label, score]
    return scores.select(*_cols(keep)).dropDuplicates().where(F.col(score).isNotNull())


def class_totals(clean: DataFrame, group: list[str], label: str = "y_true") -> DataFrame:
    """Positives P and negatives N per group."""
    y = F.col(label).cast("long")
    return clean.groupBy(*_cols(group)).agg(
        F.sum(y).alias("P"), (F.count(F.lit(1)) - F.sum(y)).alias("N")
    )


def score_counts(clean: DataFrame, group: list[str], label: str = "y_true", score: str = "y_proba") -> DataFrame:
    """Positives and negatives at each distinct score of each group.

    Equal scores form one point. The aggregation combines map-side, so tied
    scores of a hot run cost one row per partition.
    """
    y = F.col(label).cast("long")
    return clean.groupBy(*_cols(group), F.col(score).alias("score")).agg(
        F.sum(y).alias("pos"), (F.count(F.lit(1)) - F.sum(y)).alias("neg")
    )


def two_class(totals: DataFrame) -> DataFrame:
    return totals.where((F.col("P") > 0) & (F.col("N") > 0))


def run_stats(counts: DataFrame, group: list[str]) -> DataFrame:
    """P and N per group."""
    return counts.groupBy(*_cols(group)).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))


def _range_bounds(counts: DataFrame, group: list[str], range_rows: int) -> DataFrame:
    """Per group, about every ``range_rows``-th distinct score in ascending order, in blocks of similar number and size."""
    g = _cols(group)
    picked = counts.where(F.pmod(F.xxhash64(*g, F.col("score")), F.lit(range_rows)) == 0)
    bounds = picked.groupBy(*g).agg(F.array_sort(F.collect_list("score")).alias("__all"))
    width = F.ceil(F.sqrt(F.size("__all"))).cast("int")
    starts = F.sequence(F.lit(1), F.size("__all"), width)
    return bounds.select(*g, F.transform(starts, lambda i: F.slice("__all", i, width)).alias("__blocks"))


def _range_of(score: Column, blocks: Column) -> Column:
    """How many bounds lie below ``score``: first the block is found, then the place in it."""
    block = F.greatest(F.size(F.filter(blocks, lambda b: b[0] < score)), F.lit(1))
    inside = F.size(F.filter(F.element_at(blocks, block), lambda bound: bound < score))
    return F.when(blocks.isNull(), F.lit(0)).otherwise((block - 1) * F.size(blocks[0]) + inside)


def with_score_ranges(counts: DataFrame, group: list[str], range_rows: int, name: str) -> DataFrame:
    """``counts`` with the number of each row's score range in column ``name``; higher scores have higher numbers."""
    bounded = counts.join(_range_bounds(counts, group, range_rows), group, "left")
    return bounded.withColumn(name, _range_of(F.col("score"), F.col("__blocks"))).drop("__blocks")


def roc_points(counts: DataFrame, group: list[str], range_rows: int = 200_000) -> DataFrame:
    """Cumulative counts at every distinct score of every two-class group.

    Output per (group, score): pos, neg (counts at the score), tp and fp
    (counts with score >= this one), P, N, and next_pos/next_neg (counts at the
    next lower score, null for the lowest), is_first and is_last.

    Running sums are taken over ranges of about ``range_rows`` distinct scores,
    however many a group has.
    """
    g = _cols(group)
    stats = two_class(run_stats(counts, group))
    tagged = with_score_ranges(counts, group, range_rows, "__b").join(stats, group)
    w = Window.partitionBy(*g, F.col("__b")).orderBy(F.desc("score"))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = (
        tagged.withColumn("__cpos", F.sum("pos").over(running))
        .withColumn("__cneg", F.sum("neg").over(running))
        .withColumn("__npos", F.lead("pos").over(w))
        .withColumn("__nneg", F.lead("neg").over(w))
        .withColumn("__rn", F.row_number().over(w))
    )
    # One row per (group, range): totals, and counts at its highest score.
    ranges = tagged.groupBy(*g, F.col("__b")).agg(
        F.sum("pos").alias("__bpos"),
        F.sum("neg").alias("__bneg"),
        F.max_by(F.struct("pos", "neg"), F.col("score")).alias("__top"),
    )
    wb = Window.partitionBy(*g).orderBy(F.desc("__b"))
    above = wb.rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        ranges.withColumn("__opos", F.coalesce(F.sum("__bpos").over(above), F.lit(0)))
        .withColumn("__oneg", F.coalesce(F.sum("__bneg").over(above), F.lit(0)))
        .withColumn("__below", F.lead("__top").over(wb))
        .withColumn("__first_range", F.row_number().over(wb) == 1)
        .select(*g, "__b", "__opos", "__oneg", "__below", "__first_range")
    )
    pts = tagged.join(ranges, group + ["__b"])
    npos = F.coalesce(F.col("__npos"), F.col("__below.pos"))
    nneg = F.coalesce(F.col("__nneg"), F.col("__below.neg"))
    return pts.select(
        *g,
        "score",
        "pos",
        "neg",
        (F.col("__opos") + F.col("__cpos")).alias("tp"),
        (F.col("__oneg") + F.col("__cneg")).alias("fp"),
        "P",
        "N",
        npos.alias("next_pos"),
        nneg.alias("next_neg"),
        (F.col("__first_range") & (F.col("__rn") == 1)).alias("is_first"),
        npos.isNull().alias("is_last"),
    )


def curve(points: DataFrame, group: list[str]) -> DataFrame:
    """ROC curve rows: the +inf start point, then every kept point.

    A point other than the first and last is dropped when its (pos, neg)
    increase equals the next point's, i.e. it lies inside a straight segment.
    """
    g = _cols(group)
    kept = points.where(
        F.col("is_first")
        | F.col("is_last")
        | ~((F.col("pos") == F.col("next_pos")) & (F.col("neg") == F.col("next_neg")))
    ).select(*g, F.col("score").alias("threshold"), "tp", "fp", "P", "N")
    start = points.where(F.col("is_first")).select(
        *g, F.lit(INF).alias("threshold"), F.lit(0).cast("long").alias("tp"), F.lit(0).cast("long").alias("fp"), "P", "N"
    )
    return kept.unionByName(start)


def with_rates(curve_rows: DataFrame) -> DataFrame:
    return curve_rows.withColumn("tpr", F.col("tp") / F.col("P")).withColumn("fpr", F.col("fp") / F.col("N"))


def auc_from_points(points: DataFrame, group: list[str]) -> DataFrame:
    """Exact AUC per group: correctly ranked pairs plus half the tied pairs, over P*N.

    Sum over scores of neg * (2 * tp - pos), divided by 2 * P * N, in exact
    decimal arithmetic.
    """
    num = F.sum(F.col("neg").cast(DEC) * (F.lit(2) * F.col("tp") - F.col("pos")).cast(DEC))
    agg = points.groupBy(*_cols(group)).agg(
        num.alias("__num"), F.first("P").alias("positives"), F.first("N").alias("negatives")
    )
    return agg.select(
        *_cols(group),
        "positives",
        "negatives",
        (
            F.col("__num").cast("double")
            / (F.lit(2.0) * F.col("positives").cast("double") * F.col("negatives").cast("double"))
        ).alias("roc_auc"),
    )


def youden_from_curve(curve_rows: DataFrame, group: list[str]) -> DataFrame:
    """The point maximising tpr - fpr per group, compared exactly as tp*N - fp*P.

    Among equal values the highest threshold wins, so a group where no point
    beats 0 gets the +inf start point.
    """
    jnum = F.col("tp").cast(DEC) * F.col("N").cast(DEC) - F.col("fp").cast(DEC) * F.col("P").cast(DEC)
    best = curve_rows.groupBy(*_cols(group)).agg(
        F.max(F.struct(jnum.alias("j"), F.col("threshold"), F.col("tp"), F.col("fp"), F.col("P"), F.col("N"))).alias(
            "b"
        )
    )
    return best.select(
        *_cols(group),
        F.col("b.threshold").alias("threshold"),
        F.col("b.tp").alias("tp"),
        F.col("b.fp").alias("fp"),
        F.col("b.P").alias("P"),
        F.col("b.N").alias("N"),
        (F.col("b.tp") / F.col("b.P") - F.col("b.fp") / F.col("b.N")).alias("j"),
    )


def class1_metrics(tp: Column, fp: Column, fn: Column, tn: Column) -> list[Column]:
    """accuracy, precision, recall and f1 of class 1; 0 where undefined."""
    return [
        safe_ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, tp + fn).alias("recall"),
        safe_ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn).alias("f1"),
    ]


class Evaluation:
    """Shared intermediate results for evaluating many scoring runs.

    Build once and ask for the curve, AUC, Youden point or metrics; each is a
    lazy DataFrame over the same cleaned scores.
    """

    def __init__(
        self,
        scores: DataFrame,
        group: list[str] | None = None,
        label: str = "y_true",
        score: str = "y_proba",
        id_col: str | None = "loan_id",
        range_rows: int = 200_000,
        repeats: bool = False,
    ):
        self.group = group or ["run_id"]
        self.label = label
        self.score = score
        self.clean = clean_scores(scores, self.group, label, score, id_col, repeats)
        self.totals = class_totals(self.clean, self.group, label)
        self.counts = score_counts(self.clean, self.group, label, score)
        self.range_rows = range_rows
        self._points = None

    @property
    def points(self) -> DataFrame:
        """Per-score cumulative counts, persisted: curve, AUC and cut-off all read it."""
        if self._points is None:
            self._points = roc_points(self.counts, self.group, self.range_rows).persist(StorageLevel.MEMORY_AND_DISK)
        return self._points

    def release(self) -> None:
        if self._points is not None:
            self._points.unpersist()
            self._points = None

    def roc_curve(self) -> DataFrame:
        rows = with_rates(curve(self.points, self.group))
        return rows.select(*_cols(self.group), "threshold", "tp", "fp", "tpr", "fpr")

    def roc_auc(self) -> DataFrame:
        return auc_from_points(self.points, self.group)

    def youden(self) -> DataFrame:
        return youden_from_curve(curve(self.points, self.group), self.group)

    def confusion_at_youden(self) -> DataFrame:
        y = self.youden()
        return y.select(
            *_cols(self.group),
            "threshold",
            "tp",
            "fp",
            (F.col("P") - F.col("tp")).alias("fn"),
            (F.col("N") - F.col("fp")).alias("tn"),
        )

    def optimal(self) -> DataFrame:
        """Youden cut-off, exact AUC and class-1 metrics at the cut-off, per run."""
        conf = self.confusion_at_youden()
        auc = self.roc_auc().select(*_cols(self.group), "roc_auc")
        out = conf.join(auc, self.group)
        tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
        return out.select(*_cols(self.group), "threshold", "roc_auc", *class1_metrics(tp, fp, fn, tn))

    def confusion_at(self, cutoff: float, strict: bool = True, two_class_only: bool = True) -> DataFrame:
        """tp, fp, fn, tn per run when predicting 1 above (or at) a fixed cut-off."""
        s = F.col("score")
        hit = s > F.lit(cutoff) if strict else s >= F.lit(cutoff)
        # Two-class runs: the persisted points already hold per-score counts.
        source = self.points if two_class_only else self.counts
        agg = source.groupBy(*_cols(self.group)).agg(
            F.sum(F.when(hit, F.col("pos")).otherwise(0)).alias("tp"),
            F.sum(F.when(hit, F.col("neg")).otherwise(0)).alias("fp"),
            F.sum(F.when(~hit, F.col("pos")).otherwise(0)).alias("fn"),
            F.sum(F.when(~hit, F.col("neg")).otherwise(0)).alias("tn"),
        )
        return agg

    def at_default(self, cutoff: float = 0.5) -> DataFrame:
        """Exact AUC and class-1 metrics with predicted 1 when score > cutoff."""
        conf = self.confusion_at(cutoff, strict=True)
        auc = self.roc_auc().select(*_cols(self.group), "roc_auc")
        tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
        return conf.join(auc, self.group).select(
            *_cols(self.group),
            F.lit(float(cutoff)).alias("threshold"),
            "roc_auc",
            *class1_metrics(tp, fp, fn, tn),
        )

    def at_cutoffs(self, cutoffs: DataFrame) -> DataFrame:
        """Exact AUC and class-1 metrics with predicted 1 from each run's own ``threshold`` on."""
        hit = F.col("score") >= F.col("threshold")
        tp, fp = (F.sum(F.when(hit, F.col(side)).otherwise(0)) for side in ("pos", "neg"))
        conf = self.points.join(cutoffs, self.group).groupBy(*_cols(self.group), "threshold", "P", "N").agg(tp.alias("tp"), fp.alias("fp"))
        metrics = class1_metrics(F.col("tp"), F.col("fp"), F.col("P") - F.col("tp"), F.col("N") - F.col("fp"))
        return conf.join(self.roc_auc(), self.group).select(*_cols(self.group), "threshold", "roc_auc", *metrics)

    def cost_optimal(self, fp_cost: float = 1.0, fn_cost: float = 7.0) -> DataFrame:
        """The ROC point with the lowest misclassification cost per run.

        Cost = fp_cost * false positives + fn_cost * false negatives, over the
        curve's points including the +inf start (predict nothing). Among equal
        costs the highest threshold wins.
        """
        rows = curve(self.points, self.group)
        cost = F.col("fp") * F.lit(float(fp_cost)) + (F.col("P") - F.col("tp")) * F.lit(float(fn_cost))
        best = rows.groupBy(*_cols(self.group)).agg(
            F.min(F.struct(cost.alias("c"), (-F.col("threshold")).alias("t"), "tp", "fp", "P", "N")).alias("b")
        )
        return best.select(
            *_cols(self.group),
            (-F.col("b.t")).alias("threshold"),
            F.col("b.tp").alias("tp"),
            F.col("b.fp").alias("fp"),
            (F.col("b.P") - F.col("b.tp")).alias("fn"),
            (F.col("b.N") - F.col("b.fp")).alias("tn"),
            F.col("b.c").alias("cost"),
            (F.col("b.c") / (F.col("b.P") + F.col("b.N"))).alias("cost_per_loan"),
        )

    def apply_youden(self, id_col: str = "loan_id") -> DataFrame:
        """Every remaining scored row with predicted = 1 when score >= its run's cut-off."""
        cut = self.youden().select(*_cols(self.group), F.col("threshold").alias("__t"))
        rows = self.clean.join(cut, self.group)
        return rows.select(
            *_cols(self.group),
            F.col(id_col),
            F.col(self.label),
            F.col(self.score),
            (F.col(self.score) >= F.col("__t")).cast("int").alias("predicted"),
        )

    def classification_report(self, cutoff: float = 0.5) -> DataFrame:
        """Per run: precision, recall, f1 and support for classes 0 and 1 and their averages.

        Predicted 1 when score > cutoff. Every run gets four rows, one-class runs included.
        """
        conf = self.confusion_at(cutoff, strict=True, two_class_only=False)
        tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))

        def stats(hit: Column, pred: Column, actual: Column) -> tuple[Column, Column, Column]:
            p = safe_ratio(hit, pred)
            r = safe_ratio(hit, actual)
            f = F.when(p + r == 0, F.lit(0.0)).otherwise(F.lit(2.0) * p * r / (p + r))
            return p, r, f

        p1, r1, f1 = stats(tp, tp + fp, tp + fn)
        p0, r0, f0 = stats(tn, tn + fn, tn + fp)
        s1 = (tp + fn).cast("double")
        s0 = (tn + fp).cast("double")
        tot = s0 + s1

        def wavg(a: Column, b: Column) -> Column:
            return F.when(tot == 0, F.lit(0.0)).otherwise((a * s0 + b * s1) / tot)

        entries = F.array(
            F.struct(F.lit("0").alias("class_name"), p0.alias("precision"), r0.alias("recall"), f0.alias("f1_score"), (tn + fp).alias("support")),
            F.struct(F.lit("1").alias("class_name"), p1.alias("precision"), r1.alias("recall"), f1.alias("f1_score"), (tp + fn).alias("support")),
            F.struct(
                F.lit("macro avg").alias("class_name"),
                ((p0 + p1) / 2).alias("precision"),
                ((r0 + r1) / 2).alias("recall"),
                ((f0 + f1) / 2).alias("f1_score"),
                (tp + fp + fn + tn).alias("support"),
            ),
            F.struct(
                F.lit("weighted avg").alias("class_name"),
                wavg(p0, p1).alias("precision"),
                wavg(r0, r1).alias("recall"),
                wavg(f0, f1).alias("f1_score"),
                (tp + fp + fn + tn).alias("support"),
            ),
        )
        return conf.select(*_cols(self.group), F.inline(entries)).select(
            *_cols(self.group),
            "class_name",
            "precision",
            "recall",
            "f1_score",
            F.col("support").cast("bigint"),
        )


def flatten_report(report: DataFrame, group: list[str]) -> DataFrame:
    """Report rows as named values: class_<class>_<metric>, with 'f1-score' spelled as logged."""
    names = [("precision", "precision"), ("recall", "recall"), ("f1_score", "f1-score"), ("support", "support")]
    entries = F.array(
        *[
            F.struct(
                F.concat(F.lit("class_"), F.col("class_name"), F.lit(f"_{key}")).alias("metric_key"),
                F.col(col).cast("double").alias("metric_value"),
            )
            for col, key in names
        ]
    )
    return report.select(*_cols(group), F.inline(entries))


def approx_auc(
    scores: DataFrame,
    group: list[str] | None = None,
    label: str = "y_true",
    score: str = "y_proba",
    id_col: str | None = "loan_id",
    n_points: int = 2000,
) -> DataFrame:
    """ROC AUC from one quantile sketch for each class, without sorting a run's scores.

    Each class stands for itself by ``n_points`` evenly spaced quantiles, and the
    curve is drawn through these. That adds an error of ``1 / n_points`` at most
    to that of the sketches (about 0.0004 in rank; none below some 16,000 rows
    of a class).
    """
    group = group or ["run_id"]
    g = _cols(group)
    clean = clean_scores(scores, group, label, score, id_col)
    value, positive = F.col(score).cast("double"), F.col(label) == 1

    def sketch(rows: Column) -> Column:
        return F.kll_sketch_agg_double(F.when(rows, value), F.lit(16384))

    sketches = clean.groupBy(*g).agg(
        F.count_if(positive).alias("positives"),
        F.count_if(~positive).alias("negatives"),
        sketch(positive).alias("__pos"),
        sketch(~positive).alias("__neg"),
    )
    places = F.expr(f"array({', '.join(f'{(i + 0.5) / n_points!r}D' for i in range(n_points))})")
    def points(column: str, positives: int) -> Column:
        sides = F.lit(positives).alias("pos"), F.lit(1 - positives).alias("neg")
        return F.transform(F.kll_sketch_get_quantile_double(column, places), lambda x: F.struct(x.alias("score"), *sides))

    by_run = [*g, F.col("positives"), F.col("negatives")]
    both = sketches.where("positives > 0 AND negatives > 0").select(*by_run, F.inline(F.concat(points("__pos", 1), points("__neg", 0))))
    counts = both.groupBy(*by_run, "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    above = Window.partitionBy(*g).orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("tp", F.sum("pos").over(above))
    pairs = F.sum(F.col("neg") * (2 * F.col("tp") - F.col("pos")))
    return ranked.groupBy(*by_run).agg((pairs / (2 * n_points**2)).alias("approx_auc"))


def calibration_table(
    scores: DataFrame,
    group: list[str] | None = None,
    label: str = "y_true",
    score: str = "y_proba",
    id_col: str | None = "loan_id",
    n_bins: int = 10,
) -> DataFrame:
    """Mean predicted probability against observed default rate, by score bin per run.

    Bins are cut at approximate quantiles of each run's scores (deciles by
    default); a score equal to a cut goes to the lower bin. Same row rules as
    the other evaluations: repeats once, null scores out. One aggregation for
    the cuts and one for the bins, both combined map-side.
    """
    group = group or ["run_id"]
    g = _cols(group)
    clean = clean_scores(scores, group, label, score, id_col)
    fractions = [i / n_bins for i in range(1, n_bins)]
    cuts = clean.groupBy(*g).agg(F.percentile_approx(score, fractions, 10000).alias("__cuts"))
    binned = clean.join(cuts, group).withColumn(
        "__bin", F.size(F.filter(F.col("__cuts"), lambda c: c < F.col(score))) + 1
    )
    return binned.groupBy(*g, F.col("__bin").cast("int").alias("score_bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col(score)).alias("mean_score"),
        F.avg(F.col(label).cast("double")).alias("default_rate"),
        F.min(F.col(score)).alias("min_score"),
        F.max(F.col(score)).alias("max_score"),
    )


def population_stability(reference: DataFrame, current: DataFrame, score: str = "score", n_bins: int = 10, floor: float = 1e-4) -> DataFrame:
    """Population stability of a score between a reference and a current set of rows.

    Bins are cut at approximate deciles of the reference scores; each bin
    reports both sets' row counts and shares and its term
    (current - reference) * ln(current / reference) of the stability index,
    with shares floored at ``floor`` so empty bins stay finite. Null scores
    are left out. One aggregation for the cuts, one for the bin counts.
    """
    fractions = [i / n_bins for i in range(1, n_bins)]
    ref = reference.where(F.col(score).isNotNull()).select(F.col(score).alias("s"), F.lit("reference").alias("side"))
    cur = current.where(F.col(score).isNotNull()).select(F.col(score).alias("s"), F.lit("current").alias("side"))
    # The n_bins - 1 cut values are the only numbers that reach the driver.
    cuts = ref.agg(F.percentile_approx("s", fractions, 10000).alias("c")).collect()[0]["c"] or []
    bin_no = F.lit(1)
    for c in cuts:
        bin_no = bin_no + F.when(F.col("s") > F.lit(float(c)), F.lit(1)).otherwise(F.lit(0))
    binned = ref.unionByName(cur).withColumn("score_bin", bin_no.cast("int"))
    counts = binned.groupBy("score_bin").agg(
        F.count_if(F.col("side") == "reference").alias("reference_rows"),
        F.count_if(F.col("side") == "current").alias("current_rows"),
    )
    everyone = Window.partitionBy()
    ref_share = F.col("reference_rows") / F.sum("reference_rows").over(everyone)
    cur_share = F.col("current_rows") / F.sum("current_rows").over(everyone)
    out = counts.select("score_bin", "reference_rows", "current_rows", ref_share.alias("reference_share"), cur_share.alias("current_share"))
    r = F.greatest(F.col("reference_share"), F.lit(floor))
    c = F.greatest(F.col("current_share"), F.lit(floor))
    return out.withColumn("psi_term", (c - r) * F.log(c / r))
