"""Stepwise logit selection with every candidate of a step fitted in shared passes.

A step of bidirectional stepwise selection compares the current model with every
model that adds one absent variable or drops one present variable. Each Newton
iteration for all of those candidates is a single pass over the data: every
partition reduces its rows to the gradient, Hessian and log-likelihood of each
candidate (numpy), and Spark sums the partials. Candidates start from the current
coefficients, so a step usually needs only a few passes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .logit import vif_from_covariance

_PARTS = T.StructType(
    [T.StructField("m", T.IntegerType()), T.StructField("k", T.IntegerType()), T.StructField("v", T.DoubleType())]
)


@dataclass
class Candidate:
    terms: tuple[str, ...]  # slopes; the intercept is always fitted
    beta: np.ndarray  # intercept first
    ll: float = -math.inf
    cov: np.ndarray | None = None
    done: bool = False


def _pass(data: DataFrame, feats: list[str], models: list[Candidate]) -> list[tuple[np.ndarray, np.ndarray, float]]:
    index = {f: i for i, f in enumerate(feats)}
    specs = [([index[t] for t in m.terms], m.beta.copy()) for m in models]

    def part(batches):
        acc = [None] * len(specs)
        for pdf in batches:
            x_all = pdf[feats].to_numpy(dtype=float)
            n = pdf["n"].to_numpy(dtype=float)
            e = pdf["events"].to_numpy(dtype=float)
            ones = np.ones(len(pdf))
            for j, (cols, b) in enumerate(specs):
                x = np.column_stack([ones, x_all[:, cols]]) if cols else ones[:, None]
                eta = x @ b
                pr = np.exp(-np.logaddexp(0.0, -eta))
                g = x.T @ (e - n * pr)
                h = x.T @ (x * (n * pr * (1.0 - pr))[:, None])
                ll = float(np.sum(e * eta - n * np.logaddexp(0.0, eta)))
                cur = (g, h, ll)
                acc[j] = cur if acc[j] is None else (acc[j][0] + g, acc[j][1] + h, acc[j][2] + ll)
        for j, a in enumerate(acc):
            if a is None:
                continue
            vals = np.concatenate([a[0], a[1].ravel(), [a[2]]])
            yield pd.DataFrame({"m": np.full(len(vals), j, dtype=np.int32), "k": np.arange(len(vals), dtype=np.int32), "v": vals})

    rows = data.mapInPandas(part, _PARTS).groupBy("m", "k").agg(F.sum("v").alias("v")).toPandas()
    out = []
    for j, m in enumerate(models):
        p = len(m.beta)
        vals = np.zeros(p + p * p + 1)
        sub = rows[rows["m"] == j]
        vals[sub["k"].to_numpy()] = sub["v"].to_numpy()
        out.append((vals[:p], vals[p : p + p * p].reshape(p, p), float(vals[-1])))
    return out


def fit_together(data: DataFrame, feats: list[str], models: list[Candidate], max_iter: int = 30, tol: float = 1e-9) -> list[Candidate]:
    """Newton iterations for all ``models`` in lockstep; a model whose step would lower
    its likelihood halves the step on the next pass. A model has converged when its
    step is below ``tol`` or its deviance changes by less than ``tol`` relative to
    ``|deviance| + 0.1`` (the usual rule for logit fits, which also ends fits on
    separated data, where slopes grow without bound)."""
    steps = {id(m): None for m in models}
    scale = {id(m): 1.0 for m in models}
    for _ in range(max_iter):
        live = [m for m in models if not m.done]
        if not live:
            break
        stats = _pass(data, feats, live)
        for m, (g, h, ll) in zip(live, stats):
            prev = steps[id(m)]
            if prev is not None and ll < m.ll - 1e-10 * max(1.0, abs(m.ll)) and scale[id(m)] > 1e-4:
                # Back off along the last step and evaluate again.
                scale[id(m)] *= 0.5
                m.beta = m.beta - scale[id(m)] * prev
                continue
            settled = math.isfinite(m.ll) and abs(ll - m.ll) / (abs(2.0 * ll) + 0.1) < tol
            m.ll = ll
            try:
                step = np.linalg.solve(h, g)
                m.cov = np.linalg.inv(h)
            except np.linalg.LinAlgError:
                step = np.linalg.lstsq(h, g, rcond=None)[0]
                m.cov = None
            if np.max(np.abs(step)) < tol or settled:
                m.done = True
                continue
            scale[id(m)] = 1.0
            steps[id(m)] = step
            m.beta = m.beta + step
    return models


def information_criterion(m: Candidate, k: float) -> float:
    return -2.0 * m.ll + k * (len(m.terms) + 1)


def stepwise(data: DataFrame, feats: Sequence[str], k: float) -> tuple[Candidate, list[dict]]:
    """Bidirectional stepwise search from the intercept-only model, minimising
    ``-2 loglik + k * parameters``; each step takes the best single addition or
    removal and the search stops when none improves the criterion."""
    feats = list(feats)
    current = fit_together(data, feats, [Candidate((), np.zeros(1))])[0]
    history = [{"step": 0, "action": "start", "term": None, "criterion": information_criterion(current, k)}]
    for step in count(1):  # ends, since each step lowers the criterion
        cands = []
        pos = {t: i + 1 for i, t in enumerate(current.terms)}
        for f in feats:
            if f not in pos:
                cands.append(("add", f, Candidate(current.terms + (f,), np.concatenate([current.beta, [0.0]]))))
        for t in current.terms:
            keep = [i for i in range(len(current.beta)) if i != pos[t]]
            cands.append(("drop", t, Candidate(tuple(x for x in current.terms if x != t), current.beta[keep].copy())))
        if not cands:
            break
        fit_together(data, feats, [c for _, _, c in cands])
        best = min(cands, key=lambda c: (information_criterion(c[2], k), c[0], c[1]))
        if information_criterion(best[2], k) >= information_criterion(current, k) - 1e-9:
            break
        current = best[2]
        history.append({"step": step, "action": best[0], "term": best[1], "criterion": information_criterion(current, k)})
    return current, history


def refit(data: DataFrame, feats: list[str], terms: Sequence[str], start: Candidate | None = None) -> Candidate:
    terms = tuple(terms)
    beta = np.zeros(len(terms) + 1)
    if start is not None:
        where = {t: i + 1 for i, t in enumerate(start.terms)}
        beta[0] = start.beta[0]
        for i, t in enumerate(terms):
            if t in where:
                beta[i + 1] = start.beta[where[t]]
    return fit_together(data, feats, [Candidate(terms, beta)])[0]


def drop_high_vif(data: DataFrame, feats: list[str], model: Candidate, limit: float = 10.0) -> tuple[Candidate, list[str]]:
    """Drop every slope whose VIF (from the fitted covariance) exceeds ``limit``, at once, and refit."""
    if len(model.terms) < 2 or model.cov is None:
        return model, []
    vif = vif_from_covariance(model.cov[1:, 1:])
    dropped = [t for t, v in zip(model.terms, vif) if v > limit]
    if not dropped:
        return model, []
    return refit(data, feats, [t for t in model.terms if t not in dropped], model), dropped


def drop_positive_slopes(data: DataFrame, feats: list[str], model: Candidate, order: Sequence[str]) -> tuple[Candidate, list[str]]:
    """Refit repeatedly, each time dropping the first slope (in ``order``) that is positive."""
    dropped = []
    rank = {f: i for i, f in enumerate(order)}
    while True:
        positive = [t for t, b in zip(model.terms, model.beta[1:]) if b > 0]
        if not positive:
            return model, dropped
        first = min(positive, key=lambda t: rank.get(t, len(rank)))
        dropped.append(first)
        model = refit(data, feats, [t for t in model.terms if t != first], model)


def counts_frame(df: DataFrame, feats: Sequence[str], label_col: str) -> DataFrame:
    """Rows as ``(features..., n = 1, events = label)`` doubles, kept in memory and on disk."""
    return df.select(
        *[F.col(f).cast("double").alias(f) for f in feats], F.lit(1.0).alias("n"), F.col(label_col).cast("double").alias("events")
    ).persist(StorageLevel.MEMORY_AND_DISK)
