"""Logistic-regression jobs: coefficient tables, the regularised scorecard model,
sign and collinearity filters, and significance tests of every feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import logit as L
from ..operators import reports as R
from ..operators import significance as S
from ..sources.tables import write_table
from ..sources.workspace import job_dir
from .common import ID, LABEL, load
from .woe import FIXED_BIN_ATTRIBUTES, woe_features

SUMMARY_PREDICTORS = ["EXT_SOURCE_2", "EXT_SOURCE_3", "age_years"]
VIF_PREDICTORS = ["APARTMENTS_AVG", "APARTMENTS_MODE", "APARTMENTS_MEDI", "LIVINGAREA_AVG", "EXT_SOURCE_2"]


def _summary_rows(apps: DataFrame) -> DataFrame:
    df = apps.withColumn("age_years", F.col("DAYS_BIRTH") / 365.25)
    return df.dropna(subset=SUMMARY_PREDICTORS)


def fit_summary_logit(spark: SparkSession, data_dir: str) -> L.LogitFit:
    apps = load(spark, data_dir, "applications")
    rows = _summary_rows(apps)
    return L.fit_logit(L.as_counts(rows, SUMMARY_PREDICTORS, LABEL), SUMMARY_PREDICTORS)


def logit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised logit of default on two external scores and age, with its coefficient table."""
    fit = fit_summary_logit(spark, data_dir)
    tab = L.coefficient_table(fit)
    tab["log_likelihood"] = fit.log_likelihood
    tab["pseudo_r2"] = 1.0 - fit.log_likelihood / fit.null_log_likelihood
    return spark.createDataFrame(
        tab.astype({c: float for c in tab.columns if c != "term"}),
        "term string, coefficient double, se double, z double, p_value double, ci_low double, ci_high double, "
        "log_likelihood double, pseudo_r2 double",
    )


def fit_regularised(spark: SparkSession, data_dir: str, c: float = 1.0) -> tuple[L.LogitFit, DataFrame]:
    """The scorecard's default model on Train WoE columns: L2 with ``C = c``, free intercept.

    WoE columns take few values, so Train rows are collapsed to distinct WoE vectors
    with counts before the Newton passes."""
    w = woe_features(spark, data_dir)
    train = w.where(F.col("dataset") == "Train")
    fit = L.fit_logit(L.collapse(train, FIXED_BIN_ATTRIBUTES, LABEL), FIXED_BIN_ATTRIBUTES, l2=1.0, c=c)
    return fit, w


def regularised_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the L2-penalised logit (C = 1) on the Train WoE columns."""
    fit, _ = fit_regularised(spark, data_dir)
    return spark.createDataFrame([(t, float(b)) for t, b in zip(fit.terms, fit.coef)], "term string, coefficient double")


def positive_coefficient_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit, dropping the first predictor (in column order) with a positive slope, until none is left."""
    w = woe_features(spark, data_dir)
    data = L.collapse(w.where(F.col("dataset") == "Train"), FIXED_BIN_ATTRIBUTES, LABEL).persist()
    try:
        kept = list(FIXED_BIN_ATTRIBUTES)
        dropped: dict[str, int] = {}
        rnd = 0
        fit = None
        while kept:
            rnd += 1
            fit = L.fit_logit(data.groupBy(*kept).agg(F.sum("n").alias("n"), F.sum("events").alias("events")), kept)
            pos = [t for t in kept if fit.slopes[t] > 0]
            if not pos:
                break
            dropped[pos[0]] = rnd
            kept.remove(pos[0])
        final = fit.slopes if fit is not None and kept else {}
        rows = [(t, t in kept, dropped.get(t), final.get(t) if t in kept else None) for t in FIXED_BIN_ATTRIBUTES]
    finally:
        data.unpersist()
    return spark.createDataFrame(rows, "term string, kept boolean, dropped_round int, coefficient double")


def vif_filter(spark: SparkSession, data_dir: str, limit: float = 10.0) -> DataFrame:
    """VIF of each predictor from the fitted logit's slope covariance; all above 10 dropped at once."""
    apps = load(spark, data_dir, "applications").dropna(subset=VIF_PREDICTORS)
    fit = L.fit_logit(L.as_counts(apps, VIF_PREDICTORS, LABEL), VIF_PREDICTORS)
    cov = fit.cov[1:, 1:]
    vif = L.vif_from_covariance(cov)
    return spark.createDataFrame(
        [(t, float(v), bool(v > limit)) for t, v in zip(VIF_PREDICTORS, vif)], "term string, vif double, dropped boolean"
    )


def wald_f_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint Wald F-test of each feature's slopes in its own logit, all features together."""
    apps = load(spark, data_dir, "applications")
    cols = [c for c in apps.columns if c not in (ID, LABEL)]
    return S.wald_f_tests(apps, cols, LABEL)


def pvalue_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The F-test p-values banded and the features listed per band."""
    return S.pvalue_bands(wald_f_tests(spark, data_dir).cache())


def significance_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Bivariate significance report; level and band tables and the two lists are saved."""
    from .reports import LEVEL_COLUMNS

    apps = load(spark, data_dir, "applications")
    base = job_dir(spark, "significance_report", data_dir, output_dir=output_dir)
    write_table(R.default_rate_by_level(apps, LEVEL_COLUMNS, LABEL), f"{base}/default_rate_by_level")
    tests = S.wald_f_tests(apps, [c for c in apps.columns if c not in (ID, LABEL)], LABEL)
    write_table(tests, f"{base}/f_tests")
    tests = spark.read.parquet(f"{base}/f_tests")
    write_table(S.pvalue_bands(tests), f"{base}/pvalue_bands")
    out = tests.select("attribute", "p_value", (F.col("p_value") < 0.01).alias("significant"))
    write_table(out.where("significant").select("attribute"), f"{base}/significant")
    write_table(out.where("NOT significant").select("attribute"), f"{base}/not_significant")
    return out


def prediction_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of the summary logit and the regularised WoE logit on the rows both score."""
    summ = fit_summary_logit(spark, data_dir)
    reg, w = fit_regularised(spark, data_dir)
    apps = _summary_rows(load(spark, data_dir, "applications"))
    pa = apps.select(ID, L.logistic_prob(summ.slopes, summ.intercept).alias("a"))
    pb = w.select(ID, L.logistic_prob(reg.slopes, reg.intercept).alias("b"))
    j = pa.join(pb, ID)
    return j.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("a").alias("min_a"),
        F.max("a").alias("max_a"),
        F.min("b").alias("min_b"),
        F.max("b").alias("max_b"),
        F.corr("a", "b").alias("correlation"),
        F.sqrt(F.avg((F.col("a") - F.col("b")) ** 2)).alias("rmse"),
        F.max(F.abs(F.col("a") - F.col("b"))).alias("max_abs_gap"),
    )
