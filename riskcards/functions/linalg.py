"""Sufficient statistics of numeric columns in one pass.

Each partition reduces its rows to small arrays with numpy (counts, sums and cross
products); Spark sums the per-partition arrays. Only the ``p x p`` results reach
the driver, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PAIR_SCHEMA = T.StructType(
    [
        T.StructField("i", T.IntegerType()),
        T.StructField("j", T.IntegerType()),
        T.StructField("n", T.DoubleType()),
        T.StructField("sx", T.DoubleType()),
        T.StructField("sy", T.DoubleType()),
        T.StructField("sxx", T.DoubleType()),
        T.StructField("syy", T.DoubleType()),
        T.StructField("sxy", T.DoubleType()),
    ]
)


def column_means(df: DataFrame, cols: Sequence[str]) -> np.ndarray:
    """Mean of each column over its non-null values (0 for an all-null column)."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    return np.array([0.0 if row[i] is None else float(row[i]) for i in range(len(cols))])


def pairwise_moments_frame(df: DataFrame, cols: Sequence[str], center: np.ndarray | None = None) -> DataFrame:
    """For every pair ``(i, j)`` (``i <= j``), moments over rows where both columns are
    non-null: ``n, sx, sy, sxx, syy, sxy`` of the values minus ``center``.

    Centering by approximate means keeps the raw sums well conditioned.
    """
    p = len(cols)
    c0 = np.zeros(p) if center is None else np.asarray(center, float)
    iu, ju = np.triu_indices(p)

    def part(batches):
        acc = None
        for pdf in batches:
            x = pdf.to_numpy(dtype=float, na_value=np.nan) - c0
            m = ~np.isnan(x)
            xz = np.where(m, x, 0.0)
            mf = m.astype(float)
            n = mf.T @ mf
            sx = xz.T @ mf  # sum of x_i where both present
            sxx = (xz * xz).T @ mf
            sxy = xz.T @ xz
            cur = (n, sx, sxx, sxy)
            acc = cur if acc is None else tuple(a + b for a, b in zip(acc, cur))
        if acc is None:
            return
        n, sx, sxx, sxy = acc
        yield pd.DataFrame(
            {
                "i": iu.astype(np.int32),
                "j": ju.astype(np.int32),
                "n": n[iu, ju],
                "sx": sx[iu, ju],
                "sy": sx[ju, iu],
                "sxx": sxx[iu, ju],
                "syy": sxx[ju, iu],
                "sxy": sxy[iu, ju],
            }
        )

    proj = df.select(*[F.col(c).cast("double").alias(f"c{k}") for k, c in enumerate(cols)])
    parts = proj.mapInPandas(part, _PAIR_SCHEMA)
    return parts.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")])


def pairwise_moments(df: DataFrame, cols: Sequence[str], center: np.ndarray | None = None) -> pd.DataFrame:
    """:func:`pairwise_moments_frame` collected (one row per column pair)."""
    tot = pairwise_moments_frame(df, cols, center)
    return tot.toPandas().sort_values(["i", "j"]).reset_index(drop=True)


def complete_gram(df: DataFrame, cols: Sequence[str], center: np.ndarray | None = None) -> tuple[float, np.ndarray, np.ndarray]:
    """``(n, sums, cross)`` of the centered columns over rows where all are non-null."""
    p = len(cols)
    c0 = np.zeros(p) if center is None else np.asarray(center, float)
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    mom = pairwise_moments(df.where(cond), cols, c0)
    n = float(mom["n"].max()) if len(mom) else 0.0
    sums = np.zeros(p)
    cross = np.zeros((p, p))
    for r in mom.itertuples(index=False):
        cross[r.i, r.j] = cross[r.j, r.i] = r.sxy
        if r.i == r.j:
            sums[r.i] = r.sx
    return n, sums, cross


def correlation_expr() -> "F.Column":
    """Pearson r from the columns of :func:`pairwise_moments_frame`; NULL when fewer
    than 2 rows or a column is constant on them."""
    n = F.col("n")
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    ok = (n >= 2) & (vx > 1e-10 * F.col("sxx")) & (vy > 1e-10 * F.col("syy")) & (vx > 0) & (vy > 0)
    r = F.when(ok, cov / F.sqrt(vx * vy))
    return F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))


def least_squares(df: DataFrame, features: Sequence[str], target: str) -> np.ndarray:
    """Ordinary least squares of ``target`` on an intercept and ``features`` over rows
    where all are non-null: ``[intercept, b_1, ..., b_p]``.

    The normal equations come from the one-pass cross products of
    :func:`complete_gram`, so the rows never leave the executors; a
    pseudo-inverse solves them, which also copes with collinear features.
    """
    cols = list(features) + [target]
    center = column_means(df, cols)
    n, sums, cross = complete_gram(df, cols, center)
    p = len(features)
    # Cross products of the centered columns about their own means.
    cov = cross - np.outer(sums, sums) / n
    sxx, sxy = cov[:p, :p], cov[:p, p]
    beta = np.linalg.pinv(sxx) @ sxy
    mean = center + sums / n
    intercept = mean[p] - float(mean[:p] @ beta)
    return np.concatenate([[intercept], beta])
