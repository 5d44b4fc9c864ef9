"""Tail probabilities for test statistics.

Spark SQL has no ``erf`` or incomplete beta function. These are evaluated with
numpy inside vectorised pandas UDFs, over per-attribute result tables (one row per
tested feature), never over data rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def erfc(x: np.ndarray) -> np.ndarray:
    return np.array([math.erfc(v) if np.isfinite(v) else (0.0 if v > 0 else 2.0) for v in np.asarray(x, float)])


def normal_two_sided_p(z: np.ndarray) -> np.ndarray:
    """``P(|Z| >= |z|)`` for a standard normal ``Z``, i.e. ``erfc(|z| / sqrt 2)``."""
    z = np.asarray(z, float)
    out = erfc(np.abs(z) / math.sqrt(2.0))
    out[np.isnan(z)] = np.nan
    return out


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the regularised incomplete beta (modified Lentz)."""
    tiny, eps = 1e-300, 3e-16
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, 10_000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta ``I_x(a, b)``."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def f_survival(f: float, d1: float, d2: float) -> float:
    """``P(F >= f)`` for ``F ~ F(d1, d2)``."""
    if f is None or not np.isfinite(f) or d1 <= 0 or d2 <= 0:
        return float("nan")
    if f <= 0:
        return 1.0
    x = d2 / (d2 + d1 * f)
    return betainc(d2 / 2.0, d1 / 2.0, x)


@F.pandas_udf(T.DoubleType())
def normal_p_udf(z: pd.Series) -> pd.Series:
    return pd.Series(normal_two_sided_p(z.to_numpy(dtype=float, na_value=np.nan)))


@F.pandas_udf(T.DoubleType())
def f_p_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    out = [
        f_survival(float(a), float(b), float(c)) if pd.notna(a) and pd.notna(b) and pd.notna(c) else np.nan
        for a, b, c in zip(f, d1, d2)
    ]
    return pd.Series(out, dtype=float)


def normal_p(z: Column) -> Column:
    return normal_p_udf(z)


def f_p(f: Column, d1: Column, d2: Column) -> Column:
    return f_p_udf(f, d1.cast("double"), d2.cast("double"))
