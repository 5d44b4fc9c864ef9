"""Joint Wald tests of every single feature against default, all features at once.

Text features enter as dummies for all levels but the smallest; the one-predictor
logit is then saturated, so its coefficients and their inverse-information
covariance have a closed form in the level counts and the Wald statistic needs no
fit. Numeric features enter as one slope; all of them are fitted together by
batched Newton passes over ``(attribute, value, n, events)``, one Spark job per
iteration whatever the number of features.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.distributions import f_survival
from .reports import is_numeric, unpivot_values

P_BAND_EDGES = [0.0, 1e-6, 1e-4, 0.001, 0.01, 0.05, 0.1, 0.25, 0.5, 1.0]


def _categorical_wald(df: DataFrame, columns: Sequence[str], label_col: str) -> pd.DataFrame:
    if not columns:
        return pd.DataFrame(columns=["attribute", "q", "n", "f_stat"])
    long = unpivot_values(df, columns, keep=[label_col]).where(F.col("txt").isNotNull())
    lv = long.groupBy("attribute", F.col("txt").alias("level")).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(F.col(label_col)).cast("double").alias("e")
    )
    ref = lv.groupBy("attribute").agg(F.min(F.struct("level", "n", "e")).alias("r"))
    j = lv.join(F.broadcast(ref), "attribute")
    p = F.col("e") / F.col("n")
    p0 = F.col("r.e") / F.col("r.n")
    sep = (F.col("e") <= 0) | (F.col("e") >= F.col("n"))
    d = F.lit(1.0) / (F.col("n") * p * (1 - p))
    beta = F.log(p / (1 - p)) - F.log(p0 / (1 - p0))
    is_ref = F.col("level") == F.col("r.level")
    agg = j.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("levels"),
        F.sum("n").alias("n"),
        F.max(sep.cast("int")).alias("sep"),
        F.sum(F.when(~is_ref & ~sep, beta * beta / d)).alias("A"),
        F.sum(F.when(~is_ref & ~sep, beta / d)).alias("B"),
        F.sum(F.when(~is_ref & ~sep, 1 / d)).alias("C"),
        F.max(F.when(is_ref & ~sep, d)).alias("c0"),
    )
    out = agg.toPandas()
    rows = []
    for r in out.itertuples(index=False):
        q = int(r.levels) - 1
        f = None
        if q >= 1 and not r.sep and r.c0 is not None and pd.notna(r.c0):
            w = r.A - r.c0 * r.B**2 / (1 + r.c0 * r.C)
            f = w / q
        rows.append((r.attribute, q, int(r.n), f))
    return pd.DataFrame(rows, columns=["attribute", "q", "n", "f_stat"])


def _numeric_wald(df: DataFrame, columns: Sequence[str], label_col: str, max_iter: int = 30) -> pd.DataFrame:
    if not columns:
        return pd.DataFrame(columns=["attribute", "q", "n", "f_stat"])
    spark = df.sparkSession
    long = unpivot_values(df, columns, keep=[label_col]).where(F.col("num").isNotNull())
    grouped = long.groupBy("attribute", F.col("num").alias("x")).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(F.col(label_col)).cast("double").alias("e")
    )
    stats = grouped.groupBy("attribute").agg(
        F.sum("n").alias("tn"),
        F.sum("e").alias("te"),
        (F.sum(F.col("x") * F.col("n")) / F.sum("n")).alias("mu"),
        F.count(F.lit(1)).alias("distinct"),
    )
    z = grouped.join(F.broadcast(stats), "attribute")
    z = z.withColumn("z", F.col("x") - F.col("mu"))
    sd = z.groupBy("attribute").agg(F.sqrt(F.sum(F.col("n") * F.col("z") * F.col("z")) / F.sum("n")).alias("sd"))
    data = (
        z.join(F.broadcast(sd), "attribute")
        .where(F.col("sd") > 0)
        .select("attribute", (F.col("z") / F.col("sd")).alias("z"), "n", "e")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        st = stats.toPandas().set_index("attribute")
        sds = sd.toPandas().set_index("attribute")["sd"]
        active = [a for a in columns if a in st.index and sds.get(a, 0) > 0 and 0 < st.loc[a, "te"] < st.loc[a, "tn"]]
        coef = {a: [math.log(st.loc[a, "te"] / (st.loc[a, "tn"] - st.loc[a, "te"])), 0.0] for a in active}
        done: dict[str, bool] = {a: False for a in active}
        info: dict[str, list[float]] = {}
        for _ in range(max_iter):
            todo = [a for a in active if not done[a]]
            if not todo:
                break
            ct = spark.createDataFrame([(a, float(coef[a][0]), float(coef[a][1])) for a in active], "attribute string, b0 double, b1 double")
            eta = F.col("b0") + F.col("b1") * F.col("z")
            pr = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
            w = F.col("n") * pr * (1 - pr)
            r = F.col("e") - F.col("n") * pr
            sums = (
                data.join(F.broadcast(ct), "attribute")
                .groupBy("attribute")
                .agg(
                    F.sum(r).alias("g0"),
                    F.sum(r * F.col("z")).alias("g1"),
                    F.sum(w).alias("h00"),
                    F.sum(w * F.col("z")).alias("h01"),
                    F.sum(w * F.col("z") * F.col("z")).alias("h11"),
                )
                .toPandas()
                .set_index("attribute")
            )
            for a in active:
                s = sums.loc[a]
                det = s.h00 * s.h11 - s.h01**2
                info[a] = [s.h00, s.h01, s.h11]
                if done[a] or det <= 0:
                    done[a] = True
                    continue
                d0 = (s.h11 * s.g0 - s.h01 * s.g1) / det
                d1 = (-s.h01 * s.g0 + s.h00 * s.g1) / det
                coef[a][0] += d0
                coef[a][1] += d1
                if max(abs(d0), abs(d1)) < 1e-9:
                    done[a] = True
        rows = []
        for a in columns:
            n = int(st.loc[a, "tn"]) if a in st.index else 0
            f = None
            if a in coef and done.get(a) and abs(coef[a][1]) < 30:
                h00, h01, h11 = info[a]
                det = h00 * h11 - h01**2
                if det > 0:
                    var_b1 = h00 / det
                    f = coef[a][1] ** 2 / var_b1
            rows.append((a, 1, n, f))
        return pd.DataFrame(rows, columns=["attribute", "q", "n", "f_stat"])
    finally:
        data.unpersist()


def wald_f_tests(df: DataFrame, columns: Sequence[str], label_col: str) -> DataFrame:
    """``(attribute, q, n, f_stat, p_value)``: ``F = b' V^-1 b / q`` of the one-feature
    logit against ``F(q, n - q - 1)``; ``p = 1`` with a NULL statistic when the fit
    fails, separates or the feature is constant."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    num = [c for c in columns if is_numeric(fields[c])]
    txt = [c for c in columns if not is_numeric(fields[c])]
    res = pd.concat([_numeric_wald(df, num, label_col), _categorical_wald(df, txt, label_col)], ignore_index=True)
    res = res.set_index("attribute").reindex(list(columns)).reset_index()
    pv = []
    for r in res.itertuples(index=False):
        if r.f_stat is None or pd.isna(r.f_stat) or r.q is None or pd.isna(r.q) or r.q < 1:
            pv.append(1.0)
        else:
            pv.append(f_survival(float(r.f_stat), float(r.q), float(r.n - r.q - 1)))
    res["p_value"] = pv
    spark: SparkSession = df.sparkSession
    rows = [
        (
            r.attribute,
            None if pd.isna(r.q) else int(r.q),
            None if pd.isna(r.n) else int(r.n),
            None if r.f_stat is None or pd.isna(r.f_stat) else float(r.f_stat),
            float(r.p_value),
        )
        for r in res.itertuples(index=False)
    ]
    return spark.createDataFrame(rows, "attribute string, q int, n bigint, f_stat double, p_value double")


def band_label(edge: float) -> str:
    """Upper edge of a p-value band as text: 1e-06, 0.0001, 0.001, ..., 1."""
    return "1" if edge == 1.0 else repr(edge)


def pvalue_bands(tests: DataFrame, significant_edge: float = 0.01) -> DataFrame:
    """Right-closed p-value bands labelled by their upper edge; features listed by name."""
    band = None
    for lo, hi in zip(P_BAND_EDGES[:-1], P_BAND_EDGES[1:]):
        cond = (F.col("p_value") <= hi) if lo == 0.0 else ((F.col("p_value") > lo) & (F.col("p_value") <= hi))
        band = (F.when(cond, F.lit(band_label(hi))) if band is None else band.when(cond, F.lit(band_label(hi))))
    upper = None
    for hi in P_BAND_EDGES[1:]:
        c = F.col("band") == band_label(hi)
        upper = F.when(c, F.lit(hi)) if upper is None else upper.when(c, F.lit(hi))
    banded = tests.withColumn("band", band).where(F.col("band").isNotNull())
    return banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("n_features"),
        F.array_join(F.array_sort(F.collect_list("attribute")), ", ").alias("features"),
    ).select("band", "n_features", (upper <= significant_edge).alias("significant"), "features")
