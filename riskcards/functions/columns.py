"""Scalar column expressions used across the operators.

All of them are built from Spark SQL functions, so they compile into whole-stage
code and never leave the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Points to double the odds and points at even odds of the classic scorecard.
PDO = 20.0
PEO = 600.0


def points_factor(pdo: float = PDO) -> float:
    """``f = -pdo / ln 2``: multiplying a log-odds of default by ``f`` gives points."""
    return -pdo / math.log(2.0)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den``; NULL when an operand is NULL or the divisor is 0 (never infinity)."""
    n, d = col_(num), col_(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def time_of_day(hour: str | Column) -> Column:
    """Band an hour 0-23: [6,12) Morning, [12,18) Afternoon, [18,24) Evening, else Night."""
    h = col_(hour)
    return (
        F.when((h >= 6) & (h < 12), F.lit("Morning"))
        .when((h >= 12) & (h < 18), F.lit("Afternoon"))
        .when((h >= 18) & (h < 24), F.lit("Evening"))
        .otherwise(F.lit("Night"))
    )


def workday(weekday: str | Column) -> Column:
    """'Weekend' for exactly SATURDAY or SUNDAY, otherwise 'Workday' (missing included)."""
    d = col_(weekday)
    return F.when(d.isin("SATURDAY", "SUNDAY"), F.lit("Weekend")).otherwise(F.lit("Workday"))


def hash_unit_key(key: str | Column, seed: int | str) -> Column:
    """A 60-bit non-negative pseudo-random long from ``(key, seed)``.

    Built on md5 of ``"<key>:<seed>"``, so it is the same on any partitioning and in
    any engine that has md5; the value depends on nothing but the key and the seed.
    """
    text = F.concat(col_(key).cast("string"), F.lit(":"), F.lit(str(seed)))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def hash_unit(key: str | Column, seed: int | str) -> Column:
    """Uniform double in [0, 1) derived from :func:`hash_unit_key`."""
    return hash_unit_key(key, seed).cast("double") / F.lit(float(2**60))


def logistic(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def logit_clipped(p: Column, eps: float = 1e-9) -> Column:
    """``ln(p / (1 - p))`` with ``p`` clipped to ``[eps, 1 - eps]`` (pure leaves stay finite)."""
    q = F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))
    return F.log(q / (F.lit(1.0) - q))
