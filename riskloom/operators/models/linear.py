"""Linear classifiers fitted with Spark aggregates.

Both fits touch the data only through aggregations whose size depends on the
feature count d, never on the row count: O(d^2) numbers reach the driver.

* Linear discriminant analysis: one pass computes class counts, sums and
  Gram matrices; the driver solves a d x d system.
* Logistic regression with a penalised intercept: minimises
  0.5 * (|w|^2 + b^2) + C * sum_i s_i * logloss_i by Newton's method. Each
  iteration is one pass computing the loss, gradient and Hessian at the
  current coefficients. The objective is strictly convex, so a handful of
  iterations reach the exact minimiser. (MLlib's solver leaves the intercept
  unpenalised and averages the loss, so it minimises a different objective.)

Both passes run through :func:`riskloom.operators.models.moments.summed`:
NumPy reduces each task's rows to one vector and Spark sums the vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import sigmoid
from riskloom.operators.models.moments import class_moments, summed

LDA_PRIORS = (0.5241379310344827, 0.47586206896551725)


@dataclass
class LinearModel:
    """w . x + b on named features; the score is sigmoid(w . x + b)."""

    features: list[str]
    coefficients: list[float]
    intercept: float

    def margin(self) -> Column:
        z = F.lit(float(self.intercept))
        for f, w in zip(self.features, self.coefficients):
            z = z + F.col(f"`{f}`") * F.lit(float(w))
        return z

    def probability(self) -> Column:
        return sigmoid(self.margin())

    def terms(self) -> list[tuple[str, float]]:
        return list(zip(self.features, self.coefficients)) + [("intercept", self.intercept)]

    def to_json(self) -> dict:
        return {"features": self.features, "coefficients": self.coefficients, "intercept": self.intercept}

    @classmethod
    def from_json(cls, data: dict) -> "LinearModel":
        return cls(list(data["features"]), [float(x) for x in data["coefficients"]], float(data["intercept"]))


def complete_rows(df: DataFrame, features: list[str]) -> DataFrame:
    """Rows with every feature present (linear models need complete rows)."""
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f"`{f}`").isNotNull()
    return df.where(cond)


def fit_lda(
    train: DataFrame, features: list[str], label: str, priors: tuple[float, float] = LDA_PRIORS, tol: float = 1e-8
) -> LinearModel:
    """Two-class linear discriminant analysis with fixed priors.

    S = (S0 + S1) / (n - 2) from within-class scatter; w = S^+ (m1 - m0) with a
    pseudo-inverse that ignores directions whose eigenvalue is below ``tol``
    times the largest; b = -0.5 (m0 + m1) . w + ln(p1 / p0). One pass gives
    the class counts, sums and Gram matrices.
    """
    rows = complete_rows(train, features)
    d = len(features)
    mom = class_moments(rows, features, label)
    if mom[0][0] == 0 or mom[1][0] == 0:
        raise ValueError("LDA needs training rows of both classes 0 and 1")
    scatter = np.zeros((d, d))
    means = {}
    for c in (0, 1):
        n_c, s, g = mom[c]
        means[c] = s / n_c
        scatter += g - n_c * np.outer(means[c], means[c])
    n = mom[0][0] + mom[1][0]
    pooled = scatter / (n - 2)
    vals, vecs = np.linalg.eigh(pooled)
    keep = vals > tol * max(vals.max(), 0.0)
    inv = (vecs[:, keep] / vals[keep]) @ vecs[:, keep].T
    w = inv @ (means[1] - means[0])
    b = -0.5 * float((means[0] + means[1]) @ w) + math.log(priors[1] / priors[0])
    return LinearModel(list(features), [float(v) for v in w], float(b))


def fit_logistic(
    train: DataFrame,
    features: list[str],
    label: str,
    C: float = 1e-4,
    class_weight: dict | None = None,
    max_iter: int = 2000,
    tol: float = 1e-12,
) -> LinearModel:
    """L2 logistic regression with a penalised intercept, by Newton's method.

    Minimises 0.5 * (|w|^2 + b^2) + C * sum_i s_i * logloss_i, with s_i the
    class weight of row i (default {0: 1, 1: 7}). Each iteration is one pass
    over the cached complete rows that sums the loss, gradient and Hessian
    per task with NumPy; steps are halved when the objective does not fall.
    """
    weights = class_weight or {0: 1.0, 1: 7.0}
    d = len(features)
    s_expr = None
    for c, w in sorted(weights.items()):
        s_expr = F.when(F.col(label) == c, F.lit(float(w))) if s_expr is None else s_expr.when(
            F.col(label) == c, F.lit(float(w))
        )
    base = complete_rows(train, features).select(
        *[F.col(f"`{f}`").cast("double").alias(f) for f in features],
        F.col(label).cast("double").alias("__y"),
        s_expr.alias("__s"),
    ).cache()
    k = d + 1

    def evaluate(theta: np.ndarray):
        def fn(a: np.ndarray) -> np.ndarray:
            x = np.hstack([a[:, :d], np.ones((len(a), 1))])
            y, s = a[:, d], a[:, d + 1]
            z = x @ theta
            p = 1.0 / (1.0 + np.exp(-z))
            loss = s * (np.log1p(np.exp(-np.abs(z))) + np.maximum(z, 0.0) - y * z)
            grad = x.T @ (s * (p - y))
            hess = (x * (s * p * (1.0 - p))[:, None]).T @ x
            return np.concatenate([[loss.sum()], grad, hess.ravel()])

        v = summed(base, list(features) + ["__y", "__s"], fn, 1 + k + k * k)
        obj = 0.5 * float(theta @ theta) + C * v[0]
        grad = theta + C * v[1:1 + k]
        hess = np.eye(k) + C * v[1 + k:].reshape(k, k)
        return obj, grad, hess

    try:
        theta = np.zeros(k)
        obj, grad, hess = evaluate(theta)
        for _ in range(max_iter):
            step = np.linalg.solve(hess, grad)
            t = 1.0
            while True:
                cand = theta - t * step
                cand_obj, cand_grad, cand_hess = evaluate(cand)
                if cand_obj <= obj + 1e-15 * abs(obj) or t < 1e-10:
                    break
                t *= 0.5
            moved = float(np.max(np.abs(cand - theta)))
            theta, obj, grad, hess = cand, cand_obj, cand_grad, cand_hess
            if moved <= tol * max(1.0, float(np.max(np.abs(theta)))):
                break
    finally:
        base.unpersist()
    return LinearModel(list(features), [float(v) for v in theta[:d]], float(theta[d]))
