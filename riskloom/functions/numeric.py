"""Numeric expressions: NaN handling, logistic link, safe ratios, seeded draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """Read NaN as missing; other values (null included) pass through."""
    return F.when(~F.isnan(c), c)


def sigmoid(z: Column) -> Column:
    """Logistic function 1 / (1 + exp(-z)); null stays null."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def log_loss(label: Column, margin: Column) -> Column:
    """Logistic loss of a 0/1 label given the raw margin, computed stably.

    Equals -(y ln p + (1 - y) ln(1 - p)) with p = sigmoid(margin), written as
    softplus so that large margins neither overflow nor lose precision.
    """
    z = margin
    return F.log1p(F.exp(-F.abs(z))) + F.greatest(z, F.lit(0.0)) - label.cast("double") * z


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0.0 when the denominator is 0 (metric convention)."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def seeded_unit(seed: int, *parts: Column) -> Column:
    """A uniform draw in [0, 1) fixed by the seed and the given columns.

    The value depends only on the row's own fields, never on partitioning or
    row order, so sampling is repeatable and safe under task retries.
    """
    h = F.xxhash64(F.lit(seed), *parts)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
