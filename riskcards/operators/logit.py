"""Logistic regression by Newton passes over a DataFrame.

Each Newton iteration is one Spark job: every partition reduces its rows to the
gradient, Hessian and log-likelihood of the current coefficients with numpy, and a
grouped sum adds the partitions' arrays. Only ``p + p^2 + 2`` numbers per model
reach the driver, so the fit scales with the rows while the algebra stays p x p.

Rows may be collapsed first to ``(features..., n, events)`` when features take few
distinct values (WoE columns); the likelihood is the same and the passes are cheaper.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PARTS = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.DoubleType())])


@dataclass
class LogitFit:
    """Coefficients (intercept first when fitted), their covariance and fit statistics."""

    terms: list[str]
    coef: np.ndarray
    cov: np.ndarray | None
    log_likelihood: float
    null_log_likelihood: float
    n: float
    iterations: int
    converged: bool
    separated: bool = False
    extra: dict = field(default_factory=dict)

    @property
    def slopes(self) -> dict[str, float]:
        return {t: float(b) for t, b in zip(self.terms, self.coef) if t != "intercept"}

    @property
    def intercept(self) -> float:
        return float(self.coef[0]) if self.terms and self.terms[0] == "intercept" else 0.0

    def se(self) -> np.ndarray:
        if self.cov is None:
            return np.full(len(self.coef), np.nan)
        return np.sqrt(np.maximum(np.diag(self.cov), 0.0))


def collapse(df: DataFrame, features: Sequence[str], label_col: str) -> DataFrame:
    """``(features..., n, events)``: identical feature rows merged with their counts."""
    return df.groupBy(*features).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(F.col(label_col)).cast("double").alias("events")
    )


def as_counts(df: DataFrame, features: Sequence[str], label_col: str) -> DataFrame:
    """One row per input row in the ``(features..., n, events)`` form, without grouping."""
    return df.select(*[F.col(c).cast("double").alias(c) for c in features], F.lit(1.0).alias("n"), F.col(label_col).cast("double").alias("events"))


def _newton_pass(data: DataFrame, features: list[str], beta: np.ndarray, intercept: bool) -> tuple[np.ndarray, np.ndarray, float, float]:
    p = len(beta)
    b = beta.copy()

    def part(batches):
        g = np.zeros(p)
        h = np.zeros((p, p))
        ll = 0.0
        nn = 0.0
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            if intercept:
                x = np.column_stack([np.ones(len(x)), x])
            n = pdf["n"].to_numpy(dtype=float)
            e = pdf["events"].to_numpy(dtype=float)
            eta = x @ b
            pr = 1.0 / (1.0 + np.exp(-eta))
            w = n * pr * (1.0 - pr)
            g += x.T @ (e - n * pr)
            h += x.T @ (x * w[:, None])
            # log-likelihood via log1p of exp for stability
            ll += float(np.sum(e * eta - n * np.logaddexp(0.0, eta)))
            nn += float(n.sum())
        vals = np.concatenate([g, h.ravel(), [ll, nn]])
        yield pd.DataFrame({"k": np.arange(len(vals), dtype=np.int32), "v": vals})

    tot = data.mapInPandas(part, _PARTS).groupBy("k").agg(F.sum("v").alias("v")).collect()
    vals = np.zeros(p + p * p + 2)
    for r in tot:
        vals[r["k"]] = r["v"]
    return vals[:p], vals[p : p + p * p].reshape(p, p), float(vals[-2]), float(vals[-1])


def fit_logit(
    data: DataFrame,
    features: Sequence[str],
    l2: float = 0.0,
    c: float = 1.0,
    intercept: bool = True,
    max_iter: int = 50,
    tol: float = 1e-10,
    start: np.ndarray | None = None,
    persist: bool = True,
) -> LogitFit:
    """Maximum-likelihood (``l2 = 0``) or L2-penalised logit on ``(features..., n, events)``.

    The penalised objective is ``0.5 * l2 * ||slopes||^2 - c * loglik``, so ``l2 = 1,
    c = C`` is the usual ``C``-parameterised ridge logit with an unpenalised intercept.
    Step halving keeps every iteration an improvement; a slope that keeps growing
    without bound marks the data as separated.
    """
    feats = list(features)
    terms = (["intercept"] if intercept else []) + feats
    p = len(terms)
    d = data.select(*feats, "n", "events")
    if persist:
        d = d.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        beta = np.zeros(p) if start is None else np.asarray(start, float).copy()
        pen = np.full(p, l2)
        if intercept:
            pen[0] = 0.0

        def objective(ll: float, b: np.ndarray) -> float:
            return c * ll - 0.5 * float(np.sum(pen * b * b))

        g, h, ll, n = _newton_pass(d, feats, beta, intercept)
        if start is None and intercept:
            # start the intercept at the base rate
            ev = g[0] + 0.5 * n  # at beta = 0, g0 = sum(e) - n/2
            rate = min(max(ev / n, 1e-9), 1 - 1e-9) if n > 0 else 0.5
            beta[0] = math.log(rate / (1 - rate))
            g, h, ll, n = _newton_pass(d, feats, beta, intercept)
        null_ll = _null_loglik(g, beta, n, intercept, ll, d, feats)
        obj = objective(ll, beta)
        converged = False
        it = 0
        for it in range(1, max_iter + 1):
            grad = c * g - pen * beta
            hess = c * h + np.diag(pen)
            try:
                step = np.linalg.solve(hess, grad)
            except np.linalg.LinAlgError:
                step = np.linalg.lstsq(hess, grad, rcond=None)[0]
            t = 1.0
            while True:
                nb = beta + t * step
                ng, nh, nll, _ = _newton_pass(d, feats, nb, intercept)
                nobj = objective(nll, nb)
                if nobj >= obj - 1e-12 * max(1.0, abs(obj)) or t < 1e-6:
                    break
                t *= 0.5
            improvement = nobj - obj
            beta, g, h, ll, obj = nb, ng, nh, nll, nobj
            if np.max(np.abs(t * step)) < 1e-8 or abs(improvement) < tol * max(1.0, abs(obj)):
                converged = True
                break
        separated = bool(np.any(np.abs(beta[1 if intercept else 0 :]) > 25.0)) if l2 == 0 else False
        hess = c * h + np.diag(pen)
        try:
            cov = np.linalg.inv(hess) if l2 == 0 else np.linalg.inv(hess)
        except np.linalg.LinAlgError:
            cov = None
        return LogitFit(terms, beta, cov, ll, null_ll, n, it, converged, separated)
    finally:
        if persist:
            d.unpersist()


def _null_loglik(g0: np.ndarray, beta: np.ndarray, n: float, intercept: bool, ll: float, d: DataFrame, feats: list[str]) -> float:
    """Log-likelihood of the intercept-only model (from total events and rows)."""
    tot = d.agg(F.sum("events"), F.sum("n")).first()
    ev, nn = float(tot[0] or 0.0), float(tot[1] or 0.0)
    if nn <= 0 or ev <= 0 or ev >= nn:
        return 0.0
    r = ev / nn
    return ev * math.log(r) + (nn - ev) * math.log(1 - r)


def coefficient_table(fit: LogitFit) -> pd.DataFrame:
    """Term, coefficient, standard error, z, two-sided p and 95% interval."""
    se = fit.se()
    z = fit.coef / np.where(se > 0, se, np.nan)
    pv = np.array([math.erfc(abs(v) / math.sqrt(2.0)) if np.isfinite(v) else np.nan for v in z])
    q = 1.959964
    return pd.DataFrame(
        {
            "term": fit.terms,
            "coefficient": fit.coef,
            "se": se,
            "z": z,
            "p_value": pv,
            "ci_low": fit.coef - q * se,
            "ci_high": fit.coef + q * se,
        }
    )


def vif_from_covariance(cov: np.ndarray) -> np.ndarray:
    """Generalised VIF of each slope from the slopes' covariance ``V``: with ``R`` the
    correlation form of ``V``, ``vif_j = det(R_jj) det(R_-j) / det(R)``; for single
    slopes this is the diagonal of ``R^-1``."""
    s = np.sqrt(np.diag(cov))
    r = cov / np.outer(s, s)
    det_r = np.linalg.det(r)
    out = np.empty(len(s))
    for j in range(len(s)):
        keep = [k for k in range(len(s)) if k != j]
        out[j] = np.linalg.det(r[np.ix_(keep, keep)]) / det_r
    return out


def logistic_prob(coef: dict[str, float], intercept: float) -> "F.Column":
    """Probability column of a fitted logit from its named slopes."""
    z = F.lit(float(intercept))
    for name, b in coef.items():
        z = z + F.lit(float(b)) * F.col(name)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
