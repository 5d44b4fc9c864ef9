"""Jobs that evaluate scores: AUC and Gini, ROC/KS/CAP, ECDFs, histograms, densities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics as M
from .common import LABEL, SPLIT_SQL, applications_split, load
from .woe import WOE_ROWS_SQL, scored_applications


def fifth_band_risk() -> Column:
    """The benchmark risk score: minus the fifth of EXT_SOURCE_2 (2 when missing);
    higher means riskier."""
    return -F.coalesce(F.floor(F.col("EXT_SOURCE_2") * 5), F.lit(2))


def auc_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC and Gini of the benchmark score per split and in total."""
    return M.auc_by_group(applications_split(spark, data_dir), fifth_band_risk(), LABEL, "dataset")


_AUC_BODY = """
c AS (SELECT dataset, s, sum(1 - TARGET) AS good, sum(TARGET) AS bad FROM scored GROUP BY dataset, s),
c2 AS (SELECT * FROM c UNION ALL SELECT 'Total', s, sum(good), sum(bad) FROM c GROUP BY s),
w AS (
  SELECT dataset, good, bad,
         coalesce(sum(good) OVER (PARTITION BY dataset ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS below
  FROM c2
),
a AS (SELECT dataset, sum(good) AS n_good, sum(bad) AS n_bad, sum(bad * (below + 0.5 * good)) AS w FROM w GROUP BY dataset)
SELECT dataset, CAST(n_good AS BIGINT) AS n_good, CAST(n_bad AS BIGINT) AS n_bad,
       CASE WHEN n_good > 0 AND n_bad > 0 THEN w / (n_good * n_bad) END AS auc,
       CASE WHEN n_good > 0 AND n_bad > 0 THEN 2 * w / (n_good * n_bad) - 1 END AS gini
FROM a"""

AUC_GINI_SQL = f"""
WITH {SPLIT_SQL},
scored AS (SELECT s.dataset, a.TARGET, -coalesce(floor(a.EXT_SOURCE_2 * 5), 2) AS s
           FROM applications a JOIN split s USING (SK_ID_CURR)),
{_AUC_BODY}"""


def roc_ks_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points, cumulative accuracy profile and KS gap of the benchmark score."""
    return M.roc_table(load(spark, data_dir, "applications"), fifth_band_risk(), LABEL)


ROC_KS_CAP_SQL = """
WITH c AS (
  SELECT -coalesce(floor(EXT_SOURCE_2 * 5), 2) AS t, sum(1 - TARGET) AS good, sum(TARGET) AS bad, count(*) AS n
  FROM applications GROUP BY 1
),
r AS (
  SELECT t,
    sum(bad) OVER (ORDER BY t DESC) / sum(bad) OVER () AS tpr,
    sum(good) OVER (ORDER BY t DESC) / sum(good) OVER () AS fpr,
    sum(n) OVER (ORDER BY t DESC) / sum(n) OVER () AS cap
  FROM c
),
k AS (SELECT t, tpr, fpr, cap, tpr - fpr AS ks_gap FROM r)
SELECT t AS threshold, tpr, fpr, cap, ks_gap,
       t = (SELECT t FROM k ORDER BY ks_gap DESC, t DESC LIMIT 1) AS is_ks
FROM k"""


def ecdf_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """ECDF of EXT_SOURCE_2 per split and class."""
    return M.ecdf(applications_split(spark, data_dir), F.col("EXT_SOURCE_2"), ["dataset", LABEL])


ECDF_BY_CLASS_SQL = f"""
WITH {SPLIT_SQL},
v AS (SELECT s.dataset, a.TARGET, a.EXT_SOURCE_2 AS value FROM applications a JOIN split s USING (SK_ID_CURR)
      WHERE a.EXT_SOURCE_2 IS NOT NULL),
c AS (SELECT dataset, TARGET, value, count(*) AS c FROM v GROUP BY ALL)
SELECT dataset, TARGET, value,
       sum(c) OVER (PARTITION BY dataset, TARGET ORDER BY value) / sum(c) OVER (PARTITION BY dataset, TARGET) AS ecdf
FROM c"""


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width buckets of EXT_SOURCE_2 per class, empty buckets included."""
    return M.equal_width_histogram(load(spark, data_dir, "applications"), F.col("EXT_SOURCE_2"), LABEL, 10)


SCORE_HISTOGRAM_SQL = """
WITH v AS (SELECT TARGET, EXT_SOURCE_2 AS v FROM applications WHERE EXT_SOURCE_2 IS NOT NULL),
r AS (SELECT min(v) AS lo, (max(v) - min(v)) / 10 AS w FROM v),
b AS (SELECT TARGET, CASE WHEN r.w > 0 THEN least(CAST(floor((v - r.lo) / r.w) AS INTEGER) + 1, 10) ELSE 1 END AS bucket
      FROM v, r),
c AS (SELECT TARGET, bucket, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT DISTINCT TARGET, CAST(i AS INTEGER) AS bucket FROM v, range(1, 11) t(i))
SELECT g.TARGET, g.bucket, r.lo + (g.bucket - 1) * r.w AS lower, r.lo + g.bucket * r.w AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM g CROSS JOIN r LEFT JOIN c ON c.TARGET = g.TARGET AND c.bucket = g.bucket"""


def density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density of EXT_SOURCE_2 for each class, Scott bandwidth, 101-point grid."""
    return M.gaussian_density(load(spark, data_dir, "applications"), F.col("EXT_SOURCE_2"), [LABEL], "scott", 101)


_DENSITY_BODY = """
r AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
st AS (SELECT {g}, count(*) AS n, stddev_samp(v) AS sd FROM v GROUP BY ALL),
h AS (SELECT {g}, n, CASE WHEN n >= 2 AND sd > 0 THEN sd * {factor} END AS h FROM st),
grid AS (SELECT {g}, n, h.h, CAST(i AS INTEGER) AS grid_index, r.lo + i * (r.hi - r.lo) / 100 AS x
         FROM h, r, range(0, 101) t(i))
SELECT {gg}, grid.grid_index, grid.x,
  CASE WHEN grid.h IS NOT NULL THEN
    (SELECT sum(exp(-0.5 * ((grid.x - v.v) / grid.h) ^ 2)) FROM v WHERE {join}) / (grid.n * grid.h * sqrt(2 * pi()))
  END AS density
FROM grid"""

DENSITY_BY_CLASS_SQL = "WITH v AS (SELECT TARGET, EXT_SOURCE_2 AS v FROM applications WHERE EXT_SOURCE_2 IS NOT NULL)," + (
    _DENSITY_BODY.format(g="TARGET", gg="grid.TARGET", factor="pow(n, -0.2)", join="v.TARGET = grid.TARGET")
)


def score_density_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density of the fixed scorecard's scores per split and class (bandwidth 0.5 sd)."""
    scored = scored_applications(spark, data_dir)
    return M.gaussian_density(scored, F.col("score"), ["dataset", LABEL], 0.5, 101)


SCORE_DENSITY_TRAIN_TEST_SQL = (
    f"WITH {WOE_ROWS_SQL}, v AS (SELECT dataset, TARGET, -20 / ln(2) * (-2.4 - 1.0 * EXT_SOURCE_2 - 0.8 * NAME_EDUCATION_TYPE"
    " - 0.5 * NAME_INCOME_TYPE - 0.5 * CODE_GENDER - 0.5 * FLAG_OWN_CAR) + 600 AS v FROM woe_rows),"
    + _DENSITY_BODY.format(
        g="dataset, TARGET",
        gg="grid.dataset, grid.TARGET",
        factor="0.5",
        join="v.dataset = grid.dataset AND v.TARGET = grid.TARGET",
    )
)
