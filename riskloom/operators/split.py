"""Seeded stratified train/test split with exact per-class counts.

Counts: with n rows, test gets ceil(f * n) rows; class c gets
floor(n_c * n_train / n) training rows, and rows still missing go one each to
the classes with the largest fractional remainders (ties: smaller label).

Membership: each row gets a 63-bit key from a seeded hash of its content, so
the choice depends only on the data and the seed, never on partitioning or
file order. Class c sends its ``quota`` smallest keys to train.

Finding the cut-off key is a radix select rather than a global sort: count
rows per (class, key prefix), pick the prefix bucket that holds each class's
boundary, and refine inside that bucket until it is small. Only the rows of
that final bucket are ranked with a window. No window ever spans a whole
class, so a class holding most of the rows is still spread over all tasks.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_BITS = 63
BUCKET_BITS = 12
MAX_BOUNDARY_ROWS = 1_000_000


def split_counts(class_counts: dict, test_fraction: float = 0.2) -> dict:
    """Training quota per class under the largest-remainder rule.

    Raises when a class has fewer than two rows.
    """
    small = {c: k for c, k in class_counts.items() if k < 2}
    if small:
        raise ValueError(f"each class needs at least two rows to split; got {small}")
    n = sum(class_counts.values())
    frac = Fraction(str(test_fraction))
    n_test = math.ceil(frac * n)
    n_train = n - n_test
    quota = {c: (k * n_train) // n for c, k in class_counts.items()}
    remainder = {c: (k * n_train) % n for c, k in class_counts.items()}
    short = n_train - sum(quota.values())
    for c in sorted(class_counts, key=lambda c: (-remainder[c], c))[:short]:
        quota[c] += 1
    return quota


def _row_key(seed: int, cols: list[Column]) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 1)


def stratified_split(
    df: DataFrame,
    label: str,
    id_col: str,
    test_fraction: float = 0.2,
    seed: int = 42,
    key_columns: list[str] | None = None,
    split_col: str = "split",
    max_boundary_rows: int = MAX_BOUNDARY_ROWS,
) -> DataFrame:
    """Append ``split`` ('train' or 'test') to every row of ``df``.

    ``key_columns`` (default: all columns) feed the seeded row key; pass the
    columns that make a row distinct. The input is scanned a few times, so it
    should be cached or read from storage.
    """
    cols = [F.col(f"`{c}`") for c in (key_columns or df.columns)]
    keyed = df.withColumn("__k", _row_key(seed, cols)).withColumn("__k2", _row_key(seed + 1, cols))
    class_counts = {r[0]: r[1] for r in keyed.groupBy(label).count().collect()}
    if any(c is None for c in class_counts):
        raise ValueError("the label has null values")
    quota = split_counts(class_counts, test_fraction)

    # Per class: keys below `lo` go to train, above `hi` to test, and the
    # `need` smallest keys inside [lo, hi] also go to train.
    state = {}
    for c, k in class_counts.items():
        need = quota[c]
        trivial = need == 0 or need == k
        state[c] = {"lo": 0, "hi": (1 << KEY_BITS) - 1, "need": need, "final": trivial, "all": trivial}
    while any(not s["final"] for s in state.values()):
        pending = {c: s for c, s in state.items() if not s["final"]}
        bucket = None
        cond = None
        for c, s in pending.items():
            s["shift"] = max(0, (s["hi"] - s["lo"]).bit_length() - BUCKET_BITS)
            inside = (F.col(label) == F.lit(c)) & F.col("__k").between(s["lo"], s["hi"])
            b = F.shiftright(F.col("__k") - F.lit(s["lo"]), s["shift"])
            bucket = F.when(inside, b) if bucket is None else bucket.when(inside, b)
            cond = inside if cond is None else cond | inside
        hist: dict = {}
        for r in (
            keyed.where(cond).select(F.col(label).alias("c"), bucket.alias("b")).groupBy("c", "b").count().collect()
        ):
            hist.setdefault(r["c"], []).append((r["b"], r["count"]))
        for c, s in pending.items():
            cum = 0
            for b, k in sorted(hist.get(c, [])):
                if cum + k >= s["need"]:
                    lo = s["lo"] + (b << s["shift"])
                    hi = min(s["hi"], s["lo"] + ((b + 1) << s["shift"]) - 1)
                    s.update(lo=lo, hi=hi, need=s["need"] - cum)
                    s["final"] = k <= max_boundary_rows or lo == hi
                    break
                cum += k

    rule = None
    need_expr = None
    in_boundary = None
    for c, s in state.items():
        is_c = F.col(label) == F.lit(c)
        if s["all"]:
            case = F.lit("train") if s["need"] > 0 else F.lit("test")
        else:
            case = F.when(F.col("__k") < s["lo"], "train").when(F.col("__k") > s["hi"], "test")
            inside = is_c & F.col("__k").between(s["lo"], s["hi"])
            in_boundary = inside if in_boundary is None else in_boundary | inside
            need_expr = (
                F.when(is_c, F.lit(s["need"])) if need_expr is None else need_expr.when(is_c, F.lit(s["need"]))
            )
        rule = F.when(is_c, case) if rule is None else rule.when(is_c, case)
    decided = keyed.withColumn(split_col, rule.cast("string"))
    if in_boundary is None:
        return decided.drop("__k", "__k2")
    outside = decided.where(~in_boundary)
    w = Window.partitionBy(label).orderBy("__k", F.col(f"`{id_col}`"), "__k2")
    ranked = (
        decided.where(in_boundary)
        .withColumn("__r", F.row_number().over(w))
        .withColumn(split_col, F.when(F.col("__r") <= need_expr, "train").otherwise("test"))
        .drop("__r")
    )
    return outside.unionByName(ranked).drop("__k", "__k2")


def deal_folds(df: DataFrame, label: str, key_columns: list[str], folds: int = 5, seed: int = 42, groups: int = 4096) -> DataFrame:
    """Append ``fold`` (0 to ``folds`` - 1) so that each class's counts differ by at most one between folds.

    Rows are dealt out in the order of a seeded hash of their content. Places
    are counted within many small groups of hashes and shifted by the sizes of
    the groups before, so no task orders a whole class.
    """
    columns = [F.col(f"`{c}`") for c in key_columns]
    keyed = df.withColumn("__k", _row_key(seed, [*columns, *[c.isNull() for c in columns]])).withColumn("__g", F.col("__k") % groups)
    before = Window.partitionBy(label).orderBy("__g").rowsBetween(Window.unboundedPreceding, -1)
    sizes = keyed.groupBy(label, "__g").count().select(label, "__g", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before"))
    place = F.row_number().over(Window.partitionBy(label, "__g").orderBy("__k", *columns))
    dealt = keyed.withColumn("__place", place).join(sizes, [label, "__g"])
    return dealt.select(*df.columns, ((F.col("__before") + F.col("__place") - 1) % folds).cast("int").alias("fold"))
