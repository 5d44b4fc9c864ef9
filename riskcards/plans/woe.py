"""Jobs over fixed WoE bins: binning table, WoE encoding, IV ranking, monotonicity,
catalog roles and display names, and scoring with fixed coefficients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import PEO, logistic, points_factor
from ..functions.ranking import running_totals
from ..operators import woe as W
from ..sources import catalog as cat
from ..sources.tables import APPLICATIONS
from .common import ID, LABEL, SPLIT_SQL, applications_split, load

# The five attributes of the fixed-bin scorecard and how each is binned.
FIXED_BIN_ATTRIBUTES = ["EXT_SOURCE_2", "NAME_EDUCATION_TYPE", "NAME_INCOME_TYPE", "CODE_GENDER", "FLAG_OWN_CAR"]

# Fixed logit coefficients of the benchmark scorecard on those WoE columns.
FIXED_COEFFICIENTS = {
    "EXT_SOURCE_2": -1.0,
    "NAME_EDUCATION_TYPE": -0.8,
    "NAME_INCOME_TYPE": -0.5,
    "CODE_GENDER": -0.5,
    "FLAG_OWN_CAR": -0.5,
}
FIXED_INTERCEPT = -2.4


def fixed_bins() -> dict[str, Column]:
    """EXT_SOURCE_2 in fifths (``floor(5x)``), the four text attributes one bin per level."""
    bins: dict[str, Column] = {"EXT_SOURCE_2": W.floor_bin("EXT_SOURCE_2", 5.0)}
    for a in FIXED_BIN_ATTRIBUTES[1:]:
        bins[a] = W.level_bin(a)
    return bins


def fitted_fixed_woe(spark: SparkSession, data_dir: str, missing: str = "zero") -> tuple[W.FixedBinWoe, DataFrame]:
    """The fixed-bin encoder fitted on Train, and the split-tagged applications."""
    apps = applications_split(spark, data_dir)
    enc = W.FixedBinWoe(fixed_bins(), LABEL, missing).fit(apps.where(F.col("dataset") == "Train"))
    return enc, apps


def woe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``SK_ID_CURR, TARGET, dataset`` and one Train-fitted WoE column per fixed attribute."""
    enc, apps = fitted_fixed_woe(spark, data_dir)
    return enc.transform(apps, keep=(ID, LABEL, "dataset"))


def woe_table_fixed_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binning table of the fixed bins over all applications."""
    return W.woe_table(load(spark, data_dir, "applications"), fixed_bins(), LABEL)


_FIXED_BINS_UNPIVOT = """
long AS (
  SELECT 'EXT_SOURCE_2' AS attribute, coalesce(CAST(CAST(floor(EXT_SOURCE_2 * 5) AS BIGINT) AS VARCHAR), 'Missing') AS bin, TARGET FROM src
  UNION ALL SELECT 'NAME_EDUCATION_TYPE', coalesce(NAME_EDUCATION_TYPE, 'Missing'), TARGET FROM src
  UNION ALL SELECT 'NAME_INCOME_TYPE', coalesce(NAME_INCOME_TYPE, 'Missing'), TARGET FROM src
  UNION ALL SELECT 'CODE_GENDER', coalesce(CODE_GENDER, 'Missing'), TARGET FROM src
  UNION ALL SELECT 'FLAG_OWN_CAR', coalesce(FLAG_OWN_CAR, 'Missing'), TARGET FROM src
),
counts AS (SELECT attribute, bin, count(*) AS cnt, sum(TARGET) AS event FROM long GROUP BY attribute, bin),
stats AS (
  SELECT attribute, bin, cnt, cnt - event AS non_event, event,
         cnt * 1.0 / sum(cnt) OVER (PARTITION BY attribute) AS count_share,
         event * 1.0 / cnt AS event_rate,
         (cnt - event) * 1.0 / sum(cnt - event) OVER (PARTITION BY attribute) AS g,
         event * 1.0 / sum(event) OVER (PARTITION BY attribute) AS b
  FROM counts
),
table_ AS (
  SELECT attribute, bin, CAST(cnt AS BIGINT) AS count, CAST(non_event AS BIGINT) AS non_event,
         CAST(event AS BIGINT) AS event, count_share, event_rate,
         CASE WHEN non_event > 0 AND event > 0 THEN ln(g / b) ELSE 0 END AS woe,
         CASE WHEN non_event > 0 AND event > 0 THEN (g - b) * ln(g / b) ELSE 0 END AS iv,
         CASE WHEN non_event > 0 AND event > 0
              THEN 0.5 * (g * ln(g / ((g + b) / 2)) + b * ln(b / ((g + b) / 2))) ELSE 0 END AS js
  FROM stats
)"""

WOE_TABLE_FIXED_BINS_SQL = f"WITH src AS (SELECT * FROM applications), {_FIXED_BINS_UNPIVOT} SELECT * FROM table_"


def woe_transform_fixed_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every application's fixed attributes replaced by their Train WoE (0 when missing or unseen)."""
    return woe_features(spark, data_dir).select(ID, *FIXED_BIN_ATTRIBUTES)


# Train-fitted fixed-bin WoE of every application, as a DuckDB fragment.
WOE_ROWS_SQL = f"""
{SPLIT_SQL},
src AS (SELECT a.* FROM applications a JOIN split s USING (SK_ID_CURR) WHERE s.dataset = 'Train'),
{_FIXED_BINS_UNPIVOT},
woe_rows AS (
  SELECT a.SK_ID_CURR, a.TARGET, s.dataset,
    coalesce((SELECT woe FROM table_ t WHERE t.attribute = 'EXT_SOURCE_2'
              AND t.bin = CAST(CAST(floor(a.EXT_SOURCE_2 * 5) AS BIGINT) AS VARCHAR)), 0) AS EXT_SOURCE_2,
    coalesce((SELECT woe FROM table_ t WHERE t.attribute = 'NAME_EDUCATION_TYPE' AND t.bin = a.NAME_EDUCATION_TYPE), 0)
      AS NAME_EDUCATION_TYPE,
    coalesce((SELECT woe FROM table_ t WHERE t.attribute = 'NAME_INCOME_TYPE' AND t.bin = a.NAME_INCOME_TYPE), 0)
      AS NAME_INCOME_TYPE,
    coalesce((SELECT woe FROM table_ t WHERE t.attribute = 'CODE_GENDER' AND t.bin = a.CODE_GENDER), 0) AS CODE_GENDER,
    coalesce((SELECT woe FROM table_ t WHERE t.attribute = 'FLAG_OWN_CAR' AND t.bin = a.FLAG_OWN_CAR), 0) AS FLAG_OWN_CAR
  FROM applications a JOIN split s USING (SK_ID_CURR)
)"""

WOE_TRANSFORM_FIXED_BINS_SQL = f"""
WITH {WOE_ROWS_SQL}
SELECT SK_ID_CURR, EXT_SOURCE_2, NAME_EDUCATION_TYPE, NAME_INCOME_TYPE, CODE_GENDER, FLAG_OWN_CAR FROM woe_rows"""


def fixed_logit(woe: dict[str, Column] | None = None) -> Column:
    """Logit of the fixed-coefficient model on the WoE columns."""
    cols = woe or {a: F.col(a) for a in FIXED_COEFFICIENTS}
    z = F.lit(FIXED_INTERCEPT)
    for a, b in FIXED_COEFFICIENTS.items():
        z = z + F.lit(b) * cols[a]
    return z


def score_columns(logit: Column) -> list[Column]:
    f = points_factor()
    return [logit.alias("logit"), (F.lit(f) * logit + F.lit(PEO)).alias("score"), logistic(logit).alias("prob")]


def scored_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """``SK_ID_CURR, TARGET, dataset``, the five WoE columns, logit, score and prob."""
    w = woe_features(spark, data_dir)
    return w.select("*", *score_columns(fixed_logit()))


def score_from_woe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every application from its WoE columns and the fixed coefficients."""
    return scored_applications(spark, data_dir).select(ID, "logit", "score", "prob")


SCORE_FROM_WOE_SQL = f"""
WITH {WOE_ROWS_SQL},
z AS (SELECT SK_ID_CURR, -2.4 - 1.0 * EXT_SOURCE_2 - 0.8 * NAME_EDUCATION_TYPE - 0.5 * NAME_INCOME_TYPE
        - 0.5 * CODE_GENDER - 0.5 * FLAG_OWN_CAR AS logit FROM woe_rows)
SELECT SK_ID_CURR, logit, -20 / ln(2) * logit + 600 AS score, 1 / (1 + exp(-logit)) AS prob FROM z"""


def scorecard_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed weight of each model variable: population sd times coefficient, as % of the total."""
    w = woe_features(spark, data_dir)
    sig = w.agg(*[F.stddev_pop(a).alias(a) for a in FIXED_COEFFICIENTS])
    pairs = F.array(
        *[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("sigma"), F.lit(b).alias("beta")) for a, b in FIXED_COEFFICIENTS.items()]
    )
    long = sig.select(F.explode(pairs).alias("p")).select("p.*")
    total = Window.partitionBy(F.lit(0))
    sb = F.col("sigma") * F.col("beta")
    tot = F.sum(sb).over(total)
    return long.select("attribute", "sigma", F.when(tot != 0, 100.0 * sb / tot).alias("weight_pct"))


SCORECARD_WEIGHTS_SQL = f"""
WITH {WOE_ROWS_SQL},
s AS (
  SELECT 'EXT_SOURCE_2' AS attribute, stddev_pop(EXT_SOURCE_2) AS sigma, -1.0 AS beta FROM woe_rows
  UNION ALL SELECT 'NAME_EDUCATION_TYPE', stddev_pop(NAME_EDUCATION_TYPE), -0.8 FROM woe_rows
  UNION ALL SELECT 'NAME_INCOME_TYPE', stddev_pop(NAME_INCOME_TYPE), -0.5 FROM woe_rows
  UNION ALL SELECT 'CODE_GENDER', stddev_pop(CODE_GENDER), -0.5 FROM woe_rows
  UNION ALL SELECT 'FLAG_OWN_CAR', stddev_pop(FLAG_OWN_CAR), -0.5 FROM woe_rows
)
SELECT attribute, sigma, CASE WHEN sum(sigma * beta) OVER () <> 0
  THEN 100 * sigma * beta / sum(sigma * beta) OVER () END AS weight_pct FROM s"""


def _application_columns(exclude: tuple[str, ...] = (ID, LABEL)) -> list[str]:
    return [f.name for f in APPLICATIONS.fields if f.name not in exclude]


def resolve_attribute_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numerical, categorical or unclassified role of each application column."""
    apps = load(spark, data_dir, "applications")
    cols = [c for c in apps.columns if c not in (ID, LABEL)]
    return cat.resolve_roles(spark, cols, load(spark, data_dir, "attribute_catalog")).select("attribute", "role")


def _names_values_sql(names: list[str]) -> str:
    return "(VALUES " + ", ".join(f"('{n}', {i})" for i, n in enumerate(names)) + ") AS c(attribute, pos)"


RESOLVE_ATTRIBUTE_ROLES_SQL = f"""
SELECT c.attribute,
  CASE WHEN k.DATA_TYPE = 'Quantitative' THEN 'numerical'
       WHEN k.DATA_TYPE IN ('Categorical', 'Binary') THEN 'categorical'
       ELSE 'unclassified' END AS role
FROM {_names_values_sql(_application_columns())} LEFT JOIN attribute_catalog k ON k.ATTRIBUTE = c.attribute"""


def prettify_attribute_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display name of every application column, matched to the catalog ignoring case."""
    apps = load(spark, data_dir, "applications")
    names = cat.column_names_frame(spark, apps.columns).select("attribute")
    return cat.display_names(spark, names, load(spark, data_dir, "attribute_catalog"))


PRETTIFY_ATTRIBUTE_NAMES_SQL = f"""
SELECT attribute, coalesce(clean, attribute) AS display_name FROM (
  SELECT c.attribute, k.CLEAN_ATTRIBUTE AS clean,
         row_number() OVER (PARTITION BY c.attribute ORDER BY (k.ATTRIBUTE <> c.attribute) NULLS LAST, k.ATTRIBUTE) AS r
  FROM {_names_values_sql(_application_columns(()))} LEFT JOIN attribute_catalog k ON lower(k.ATTRIBUTE) = lower(c.attribute)
) WHERE r = 1"""


def categorical_attributes(spark: SparkSession, apps: DataFrame, catalog: DataFrame) -> list[str]:
    roles = cat.roles_by_name(spark, [c for c in apps.columns if c not in (ID, LABEL)], catalog)
    return roles[cat.CATEGORICAL]


def numerical_attributes(spark: SparkSession, apps: DataFrame, catalog: DataFrame) -> list[str]:
    roles = cat.roles_by_name(spark, [c for c in apps.columns if c not in (ID, LABEL)], catalog)
    return roles[cat.NUMERICAL]


def information_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """IV of every categorical attribute (one bin per level), its strength, rank and whether kept."""
    apps = load(spark, data_dir, "applications")
    names = categorical_attributes(spark, apps, load(spark, data_dir, "attribute_catalog"))
    table = W.woe_table(apps, {a: W.level_bin(a) for a in names}, LABEL)
    return W.rank_by_iv(W.information_value(table))


def _categorical_candidates() -> list[str]:
    return [f.name for f in APPLICATIONS.fields if f.name not in (ID, LABEL) and f.dataType.typeName() in ("string", "integer")]


INFORMATION_VALUE_RANKING_SQL = (
    "WITH long0 AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS attribute, coalesce(CAST({c} AS VARCHAR), 'Missing') AS bin, TARGET FROM applications"
        for c in _categorical_candidates()
    )
    + """),
long AS (SELECT * FROM long0 WHERE attribute IN
  (SELECT ATTRIBUTE FROM attribute_catalog WHERE DATA_TYPE IN ('Categorical', 'Binary'))),
counts AS (SELECT attribute, bin, count(*) AS cnt, sum(TARGET) AS event FROM long GROUP BY attribute, bin),
stats AS (
  SELECT attribute, cnt, event,
         (cnt - event) * 1.0 / sum(cnt - event) OVER (PARTITION BY attribute) AS g,
         event * 1.0 / sum(event) OVER (PARTITION BY attribute) AS b
  FROM counts
),
ivs AS (
  SELECT attribute, sum(CASE WHEN cnt - event > 0 AND event > 0 THEN (g - b) * ln(g / b) ELSE 0 END) AS iv
  FROM stats GROUP BY attribute
)
SELECT attribute, iv,
  CASE WHEN iv < 0.02 THEN 'Generally Unpredictive' WHEN iv < 0.1 THEN 'Weak' WHEN iv < 0.3 THEN 'Medium'
       ELSE 'Strong' END AS strength,
  iv >= 0.02 AS kept,
  CAST(row_number() OVER (ORDER BY iv DESC, attribute) AS INTEGER) AS rank
FROM ivs"""
)

MONOTONICITY_ATTRIBUTES = ["EXT_SOURCE_2", "EXT_SOURCE_3", "DAYS_BIRTH", "AMT_CREDIT"]


def percent_rank_bins(df: DataFrame, attributes: list[str], label_col: str, n_bins: int = 5) -> DataFrame:
    """``(attribute, bin, count, event)`` with ``bin = floor(n_bins * percent_rank)`` of
    each non-null value (ties share the lower rank).

    The rank of a value is one plus the number of smaller values, taken from bucketed
    running totals over the distinct values, so no window spans a whole attribute.
    """
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("double").alias("v")) for a in attributes])
    long = df.select(F.col(label_col).alias("_y"), F.explode(pairs).alias("p")).select("p.*", "_y").where(F.col("v").isNotNull())
    by_value = long.groupBy("attribute", "v").agg(F.count(F.lit(1)).alias("c"), F.sum("_y").alias("e"))
    ranked = running_totals(by_value, "v", ["c"], ["attribute"], inclusive=False)
    n = Window.partitionBy("attribute")
    ranked = ranked.withColumn("_n", F.sum("c").over(n))
    pr = F.when(F.col("_n") > 1, F.col("cum_c") / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    binned = ranked.withColumn("bin", F.floor(F.lit(float(n_bins)) * pr).cast("int"))
    return binned.groupBy("attribute", "bin").agg(F.sum("c").alias("count"), F.sum("e").alias("event"))


def monotonicity_flags(bins: DataFrame, order_col: str = "bin") -> DataFrame:
    """Per attribute, whether the event rate never falls / never rises in bin order."""
    w = Window.partitionBy("attribute").orderBy(order_col)
    r = bins.withColumn("_rate", F.col("event") / F.col("count")).withColumn("_prev", F.lag("_rate").over(w))
    agg = r.groupBy("attribute").agg(
        F.count(F.lit(1)).cast("int").alias("n_bins"),
        F.coalesce(F.bool_and(F.col("_rate") >= F.col("_prev")), F.lit(True)).alias("non_decreasing"),
        F.coalesce(F.bool_and(F.col("_rate") <= F.col("_prev")), F.lit(True)).alias("non_increasing"),
    )
    return agg.withColumn("monotone", F.col("non_decreasing") | F.col("non_increasing"))


def monotonicity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the default rate is monotone over quintile bins of four numerical attributes."""
    apps = load(spark, data_dir, "applications")
    return monotonicity_flags(percent_rank_bins(apps, MONOTONICITY_ATTRIBUTES, LABEL))


MONOTONICITY_CHECK_SQL = (
    "WITH long AS ("
    + " UNION ALL ".join(
        f"SELECT '{a}' AS attribute, CAST({a} AS DOUBLE) AS v, TARGET FROM applications WHERE {a} IS NOT NULL"
        for a in MONOTONICITY_ATTRIBUTES
    )
    + """),
b AS (SELECT attribute, CAST(floor(5 * percent_rank() OVER (PARTITION BY attribute ORDER BY v)) AS INTEGER) AS bin, TARGET FROM long),
r AS (SELECT attribute, bin, avg(TARGET) AS rate FROM b GROUP BY attribute, bin),
l AS (SELECT attribute, bin, rate, lag(rate) OVER (PARTITION BY attribute ORDER BY bin) AS prev FROM r)
SELECT attribute, CAST(count(*) AS INTEGER) AS n_bins,
  coalesce(bool_and(rate >= prev), true) AS non_decreasing,
  coalesce(bool_and(rate <= prev), true) AS non_increasing,
  coalesce(bool_and(rate >= prev), true) OR coalesce(bool_and(rate <= prev), true) AS monotone
FROM l GROUP BY attribute"""
)

SCORECARD_SIZE_PREDICTORS = ["NAME_EDUCATION_TYPE", "NAME_INCOME_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "NAME_FAMILY_STATUS"]


def scorecard_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values per predictor and their sum, the number of rows of the scorecard."""
    apps = load(spark, data_dir, "applications")
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("v")) for a in SCORECARD_SIZE_PREDICTORS])
    long = apps.select(F.explode(pairs).alias("p")).select("p.*").where(F.col("v").isNotNull())
    per = long.groupBy("attribute").agg(F.count_distinct("v").alias("n_distinct"))
    total = per.agg(F.lit("TOTAL").alias("attribute"), F.sum("n_distinct").cast("long").alias("n_distinct"))
    return per.unionByName(total)


SCORECARD_SIZE_SQL = (
    "WITH per AS ("
    + " UNION ALL ".join(
        f"SELECT '{a}' AS attribute, CAST(count(DISTINCT {a}) AS BIGINT) AS n_distinct FROM applications"
        for a in SCORECARD_SIZE_PREDICTORS
    )
    + ") SELECT * FROM per UNION ALL SELECT 'TOTAL', CAST(sum(n_distinct) AS BIGINT) FROM per"
)
