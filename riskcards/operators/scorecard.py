"""Points scorecards from fitted models.

A scorecard is a small table (one row per attribute bin), so its arithmetic runs on
the driver over the binning table; applying it to applications is a projection
(one CASE expression per attribute), never a join against the data.

With ``f = -pdo / ln 2``:

* logistic points of bin ``i`` of attribute ``j``: ``f * b_j * woe_ij + (f * b0 + peo) / K``
* score of a row: ``f * (sum_j b_j * woe_j + b0) + peo``, the sum of its bins' points
* min-max scaled points: raw ``c_ij = -b_j woe_ij`` shifted per attribute and scaled
  so that the lowest possible total is ``lo`` and the highest ``hi``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pandas as pd

from ..functions.columns import PDO, PEO, points_factor


def logistic_points(
    bins: pd.DataFrame,
    coefficients: Mapping[str, float],
    intercept: float,
    pdo: float = PDO,
    peo: float = PEO,
    woe_col: str = "woe",
) -> pd.DataFrame:
    """Add ``coefficient`` and ``points`` to a binning table (attributes without a
    coefficient get NULL points). ``woe_col`` must hold the WoE that scoring applies."""
    f = points_factor(pdo)
    k = len(coefficients)
    out = bins.copy()
    out["coefficient"] = out["attribute"].map(lambda a: coefficients.get(a))
    shift = (f * intercept + peo) / k
    out["points"] = [
        None if c is None or pd.isna(c) else f * c * w + shift for c, w in zip(out["coefficient"], out[woe_col])
    ]
    return out


def minmax_points(bins: pd.DataFrame, coefficients: Mapping[str, float], lo: float = 300.0, hi: float = 850.0) -> pd.DataFrame:
    """Points scaled so that totals span ``[lo, hi]``: ``c_ij = -b_j * woe_ij`` moved to
    start at 0 within each attribute, times ``(hi - lo) / (S_max - S_min)``, plus ``lo / K``."""
    out = bins[bins["attribute"].isin(list(coefficients))].copy()
    out["raw"] = [-coefficients[a] * w for a, w in zip(out["attribute"], out["woe"])]
    mins = out.groupby("attribute")["raw"].transform("min")
    per_min = out.groupby("attribute")["raw"].min()
    per_max = out.groupby("attribute")["raw"].max()
    span = float(per_max.sum() - per_min.sum())
    k = len(coefficients)
    scale = (hi - lo) / span if span > 0 else 0.0
    out["points"] = (out["raw"] - mins) * scale + lo / k
    return out.drop(columns=["raw"])


def category_label(categories: Iterable[str] | None, has_missing: bool, max_len: int = 1) -> str:
    """Short label of a category bin: its sorted categories, the first ``max_len``
    kept and '...' appended when there are more; 'Missing' always kept when the bin
    holds nulls."""
    cats = sorted(c for c in (categories or []) if c is not None)
    parts = cats[:max_len]
    label = ", ".join(parts)
    if len(cats) > max_len:
        label = f"{label}, ..." if label else "..."
    if has_missing:
        label = f"{label}, Missing" if label else "Missing"
    return label


def interval_label(lower: float | None, upper: float | None) -> str:
    lo = "-inf" if lower is None or pd.isna(lower) else f"{lower:g}"
    hi = "inf" if upper is None or pd.isna(upper) else f"{upper:g}"
    return f"[{lo}, {hi})"
