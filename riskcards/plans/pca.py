"""Principal components of the housing measures.

The nine apartment, basement and living-area measures (average, mode and median
of each) are nearly redundant; a few components of their standardised values
carry most of the information. The fit uses Train rows with all nine present.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import pca as P
from .common import ID, applications_split

HOUSING = [f"{g}_{s}" for g in ("APARTMENTS", "BASEMENTAREA", "LIVINGAREA") for s in ("AVG", "MODE", "MEDI")]
VARIANCE_SHARE = 0.8
LOADING_QUANTILE = 0.5


def fitted_housing_pca(spark: SparkSession, data_dir: str) -> tuple[P.PcaFit, DataFrame]:
    apps = applications_split(spark, data_dir)
    return P.fit_pca(apps.where(F.col("dataset") == "Train"), HOUSING, VARIANCE_SHARE), apps


def pca_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every application with the fewest housing components reaching 80% of the variance."""
    fit, apps = fitted_housing_pca(spark, data_dir)
    return apps.select(ID, *[fit.component(j).alias(f"pc_{j + 1}") for j in range(fit.k)])


def pca_variance_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance, share and cumulative share of each housing component."""
    fit, _ = fitted_housing_pca(spark, data_dir)
    p = len(fit.columns)
    pct = 100.0 * fit.eigenvalues / p
    cum = np.cumsum(pct)
    rows = [(j + 1, float(fit.eigenvalues[j]), float(pct[j]), float(cum[j]), j < fit.k) for j in range(p)]
    return spark.createDataFrame(rows, "component int, variance double, pct double, cum_pct double, selected boolean")


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadings of the selected components for the variables with some loading above
    the median absolute loading."""
    fit, _ = fitted_housing_pca(spark, data_dir)
    load = fit.vectors[:, : fit.k]
    threshold = float(np.quantile(np.abs(load).ravel(), LOADING_QUANTILE))
    keep = [i for i in range(len(fit.columns)) if (np.abs(load[i]) > threshold).any()]
    rows = [(j + 1, fit.columns[i], float(load[i, j])) for j in range(fit.k) for i in keep]
    return spark.createDataFrame(rows, "component int, variable string, loading double")
