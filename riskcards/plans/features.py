"""Jobs that turn the raw loan tables into per-applicant features.

Each job takes the session and the folder holding the tables and returns a
DataFrame; jobs that save tables write them under the session's shared folder
(see :mod:`riskcards.sources.workspace`) in a new folder for each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as feat
from ..operators.sampling import concat_train_test as _concat
from ..operators.sampling import sample_n, select_cases
from ..sources.tables import write_table
from ..sources.workspace import job_dir
from .common import ID, LABEL, SPLIT_SQL, applications_split, load


def split_train_test(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Seeded 70/30 split with exact class proportions, saved keyed by applicant."""
    split = applications_split(spark, data_dir).select(ID, LABEL, "dataset")
    path = job_dir(spark, "split_train_test", data_dir, output_dir=output_dir)
    write_table(split, path)
    return spark.read.parquet(path)


SPLIT_TRAIN_TEST_SQL = f"WITH {SPLIT_SQL} SELECT SK_ID_CURR, TARGET, dataset FROM split"


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, defaults and % default for Train, Test and Total (a rollup of the split)."""
    s = applications_split(spark, data_dir)
    agg = s.rollup("dataset").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.when(F.col(LABEL) == 1, 1).otherwise(0)).cast("long").alias("n_bad")
    )
    agg = agg.where(F.col("dataset").isNotNull() | F.grouping("dataset").cast("boolean"))
    return agg.select(
        F.coalesce(F.col("dataset"), F.lit("Total")).alias("dataset"),
        "n_rows",
        "n_bad",
        F.bround(100.0 * F.col("n_bad") / F.col("n_rows"), 2).alias("pct_bad"),
    )


CLASS_BALANCE_SQL = f"""
WITH {SPLIT_SQL},
g AS (
  SELECT dataset, count(*) AS n_rows, sum(CASE WHEN TARGET = 1 THEN 1 ELSE 0 END) AS n_bad FROM split GROUP BY dataset
  UNION ALL
  SELECT 'Total', count(*), sum(CASE WHEN TARGET = 1 THEN 1 ELSE 0 END) FROM split
)
SELECT dataset, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_bad AS BIGINT) AS n_bad,
       round_even(100.0 * n_bad / n_rows, 2) AS pct_bad
FROM g"""


def concat_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and Test parts stacked again on their shared columns with the tag."""
    s = applications_split(spark, data_dir)
    train = s.where(F.col("dataset") == "Train").drop("dataset")
    test = s.where(F.col("dataset") == "Test").drop("dataset")
    return _concat(train, test).select(ID, LABEL, "dataset")


CONCAT_TRAIN_TEST_SQL = f"WITH {SPLIT_SQL} SELECT SK_ID_CURR, TARGET, dataset FROM split WHERE dataset IS NOT NULL"


def development_sample(spark: SparkSession, data_dir: str, n: int = 10_000, seed: int = 1234) -> DataFrame:
    """Exact-size seeded sample of applications without replacement."""
    return sample_n(load(spark, data_dir, "applications"), n, seed, ID)


DEVELOPMENT_SAMPLE_SQL = """
SELECT * FROM applications
ORDER BY CAST(('0x' || substr(md5(CAST(SK_ID_CURR AS VARCHAR) || ':1234'), 1, 15)) AS BIGINT), SK_ID_CURR
LIMIT 10000"""


def select_default_cases(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """The first ``k`` defaulters by id, as cases to explain."""
    return select_cases(load(spark, data_dir, "applications"), F.col(LABEL) == 1, k, ID)


SELECT_DEFAULT_CASES_SQL = "SELECT * FROM applications WHERE TARGET = 1 ORDER BY SK_ID_CURR LIMIT 2"


def application_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit ratios, time-of-day band and workday flag per application."""
    apps = load(spark, data_dir, "applications")
    return feat.application_row_features(apps).select(ID, *feat.ROW_FEATURES)


APPLICATION_ROW_FEATURES_SQL = """
SELECT SK_ID_CURR,
  CASE WHEN AMT_GOODS_PRICE <> 0 THEN AMT_CREDIT / AMT_GOODS_PRICE END AS LTV,
  CASE WHEN AMT_ANNUITY <> 0 THEN AMT_CREDIT / AMT_ANNUITY END AS LB_Credit_Length,
  CASE WHEN AMT_INCOME_TOTAL <> 0 THEN AMT_CREDIT / AMT_INCOME_TOTAL END AS Credit_to_Inc,
  CASE WHEN HOUR_APPR_PROCESS_START >= 6 AND HOUR_APPR_PROCESS_START < 12 THEN 'Morning'
       WHEN HOUR_APPR_PROCESS_START >= 12 AND HOUR_APPR_PROCESS_START < 18 THEN 'Afternoon'
       WHEN HOUR_APPR_PROCESS_START >= 18 AND HOUR_APPR_PROCESS_START < 24 THEN 'Evening'
       ELSE 'Night' END AS DAYTIME_PROCESS_START,
  CASE WHEN WEEKDAY_APPR_PROCESS_START IN ('SATURDAY', 'SUNDAY') THEN 'Weekend' ELSE 'Workday' END
    AS WORKDAY_PROCESS_START
FROM applications"""


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven per-applicant features from bureau credits."""
    apps = load(spark, data_dir, "applications")
    return feat.history_features(apps, load(spark, data_dir, "bureau"), feat.bureau_specs())


BUREAU_FEATURES_SQL = """
SELECT a.SK_ID_CURR,
  CAST(coalesce(b.n_active, 0) AS BIGINT) AS N_BUREAU_ACTIVE,
  CAST(coalesce(b.n_year, 0) AS BIGINT) AS N_BUREAU_LAST_YEAR,
  CAST(coalesce(b.age_last, -2922) AS INTEGER) AS AGE_LAST_BUREAU,
  CAST(coalesce(b.age_first, 0) AS INTEGER) AS AGE_BUREAU,
  CAST(coalesce(b.exposure, 0) AS DOUBLE) AS BUREAU_EXP,
  CAST(coalesce(b.bad30, 0) AS BIGINT) AS N_BUREAU_CURR_BAD_30,
  CAST(coalesce(b.bad60, 0) AS BIGINT) AS N_BUREAU_CURR_BAD_60
FROM applications a LEFT JOIN (
  SELECT SK_ID_CURR,
    count(CASE WHEN CREDIT_ACTIVE = 'Active' THEN SK_ID_BUREAU END) AS n_active,
    count(CASE WHEN DAYS_CREDIT >= -365 THEN SK_ID_BUREAU END) AS n_year,
    max(DAYS_CREDIT) AS age_last, min(DAYS_CREDIT) AS age_first,
    sum(CASE WHEN CREDIT_ACTIVE = 'Active' THEN AMT_CREDIT_SUM END) AS exposure,
    count(CASE WHEN CREDIT_DAY_OVERDUE >= 30 THEN SK_ID_BUREAU END) AS bad30,
    count(CASE WHEN CREDIT_DAY_OVERDUE >= 60 THEN SK_ID_BUREAU END) AS bad60
  FROM bureau GROUP BY SK_ID_CURR) b ON a.SK_ID_CURR = b.SK_ID_CURR"""


def previous_loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five per-applicant features from approved earlier applications."""
    apps = load(spark, data_dir, "applications")
    prev = feat.approved_previous(load(spark, data_dir, "previous_application"))
    return feat.history_features(apps, prev, feat.previous_specs())


PREVIOUS_LOAN_FEATURES_SQL = """
SELECT a.SK_ID_CURR,
  CAST(coalesce(p.n_active, 0) AS BIGINT) AS N_PREV_ACTIVE,
  CAST(coalesce(p.n_year, 0) AS BIGINT) AS N_PREV_LAST_YEAR,
  CAST(coalesce(p.age_last, -2922) AS INTEGER) AS AGE_LAST_HC,
  CAST(coalesce(p.age_first, 0) AS INTEGER) AS AGE_HC,
  CAST(coalesce(p.exposure, 0) AS DOUBLE) AS HC_EXP
FROM applications a LEFT JOIN (
  SELECT SK_ID_CURR,
    count(CASE WHEN DAYS_TERMINATION >= 0 THEN SK_ID_PREV END) AS n_active,
    count(CASE WHEN DAYS_DECISION >= -365 THEN SK_ID_PREV END) AS n_year,
    max(DAYS_DECISION) AS age_last, min(DAYS_DECISION) AS age_first,
    sum(CASE WHEN DAYS_TERMINATION >= 0 THEN AMT_CREDIT END) AS exposure
  FROM previous_application WHERE NAME_CONTRACT_STATUS = 'Approved'
  GROUP BY SK_ID_CURR) p ON a.SK_ID_CURR = p.SK_ID_CURR"""


def delinquency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan-months 30+ days past due in the last month, quarter and year."""
    apps = load(spark, data_dir, "applications")
    stacked = feat.stack_balances(load(spark, data_dir, "pos_cash_balance"), load(spark, data_dir, "credit_card_balance"), None)
    return feat.history_features(apps, stacked, feat.delinquency_specs())


DELINQUENCY_FEATURES_SQL = """
SELECT a.SK_ID_CURR,
  CAST(coalesce(d.c1, 0) AS BIGINT) AS N_HC_BAD_30_CURR,
  CAST(coalesce(d.c3, 0) AS BIGINT) AS N_HC_BAD_30_QRT,
  CAST(coalesce(d.c12, 0) AS BIGINT) AS N_HC_BAD_30_YR
FROM applications a LEFT JOIN (
  SELECT SK_ID_CURR,
    count(CASE WHEN SK_DPD_DEF >= 30 AND MONTHS_BALANCE >= -1 THEN 1 END) AS c1,
    count(CASE WHEN SK_DPD_DEF >= 30 AND MONTHS_BALANCE >= -3 THEN 1 END) AS c3,
    count(CASE WHEN SK_DPD_DEF >= 30 AND MONTHS_BALANCE >= -12 THEN 1 END) AS c12
  FROM (SELECT SK_ID_CURR, MONTHS_BALANCE, SK_DPD_DEF FROM pos_cash_balance
        UNION ALL SELECT SK_ID_CURR, MONTHS_BALANCE, SK_DPD_DEF FROM credit_card_balance)
  GROUP BY SK_ID_CURR) d ON a.SK_ID_CURR = d.SK_ID_CURR"""


def card_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Utilisation of every card month, undefined ratios replaced by the table median."""
    cards = load(spark, data_dir, "credit_card_balance")
    return feat.card_utilisation(cards).select("SK_ID_CURR", "SK_ID_PREV", "MONTHS_BALANCE", "utilisation")


# Shared by the card queries: the median of the ratio over the whole table.
CARD_MEDIAN_SQL = """
cc AS (
  SELECT *, CASE WHEN isnan(AMT_BALANCE) THEN NULL ELSE AMT_BALANCE END AS bal FROM credit_card_balance
),
med AS (
  SELECT quantile_cont(r, 0.5) AS m FROM (
    SELECT CASE WHEN AMT_CREDIT_LIMIT_ACTUAL <> 0 THEN bal / AMT_CREDIT_LIMIT_ACTUAL
                WHEN bal > 0 THEN CAST('inf' AS DOUBLE)
                WHEN bal < 0 THEN CAST('-inf' AS DOUBLE) END AS r
    FROM cc) WHERE r IS NOT NULL
),
util AS (
  SELECT cc.*, coalesce(CASE WHEN AMT_CREDIT_LIMIT_ACTUAL <> 0 THEN bal / AMT_CREDIT_LIMIT_ACTUAL END, med.m) AS utilisation
  FROM cc, med
)"""

CARD_UTILISATION_SQL = f"WITH {CARD_MEDIAN_SQL} SELECT SK_ID_CURR, SK_ID_PREV, MONTHS_BALANCE, utilisation FROM util"


def card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five card features of the last month and quarter."""
    apps = load(spark, data_dir, "applications")
    cards = feat.card_utilisation(load(spark, data_dir, "credit_card_balance"))
    return feat.history_features(apps, cards, feat.card_specs())


CARD_FEATURES_SQL = f"""
WITH {CARD_MEDIAN_SQL}
SELECT a.SK_ID_CURR,
  CAST(coalesce(c.act, 0) AS BIGINT) AS COUNT_ACTIVE_CC_CURR,
  CAST(coalesce(c.over1, 0) AS BIGINT) AS COUNT_CC_OVER_LIMIT_CURR,
  CAST(coalesce(c.over3, 0) AS BIGINT) AS TIMES_CC_OVER_LIMIT_QRT,
  c.u1 AS CC_PROP_CONS_CURR, c.u3 AS CC_PROP_CONS_QRT
FROM applications a LEFT JOIN (
  SELECT SK_ID_CURR,
    count(CASE WHEN MONTHS_BALANCE = -1 AND bal > 1e-8 THEN 1 END) AS act,
    count(CASE WHEN MONTHS_BALANCE = -1 AND bal > AMT_CREDIT_LIMIT_ACTUAL THEN 1 END) AS over1,
    count(CASE WHEN MONTHS_BALANCE >= -3 AND bal > AMT_CREDIT_LIMIT_ACTUAL THEN 1 END) AS over3,
    avg(CASE WHEN MONTHS_BALANCE = -1 THEN utilisation END) AS u1,
    avg(CASE WHEN MONTHS_BALANCE >= -3 THEN utilisation END) AS u3
  FROM util GROUP BY SK_ID_CURR) c ON a.SK_ID_CURR = c.SK_ID_CURR"""


def build_feature_table(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Applications and four history tables to one split-tagged feature table.

    Every table is read with its explicit schema, each history table is aggregated
    once, and the result is written partitioned by ``dataset`` (replacing an
    earlier run) and read back.
    """
    apps = applications_split(spark, data_dir)
    apps = feat.application_row_features(apps)
    out = feat.add_history_features(
        apps,
        load(spark, data_dir, "bureau"),
        load(spark, data_dir, "previous_application"),
        load(spark, data_dir, "pos_cash_balance"),
        load(spark, data_dir, "credit_card_balance"),
    )
    path = job_dir(spark, "feature_table", data_dir, output_dir=output_dir)
    write_table(out, path, partition_by=["dataset"])
    return spark.read.parquet(path)


def prepare_history_extracts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stack the monthly balance tables into one loan-month table and save approved
    earlier applications beside it; both outputs are replaced on a rerun."""
    pos = load(spark, data_dir, "pos_cash_balance")
    cards = load(spark, data_dir, "credit_card_balance")
    prev = load(spark, data_dir, "previous_application")
    base = job_dir(spark, "history_extracts", data_dir, output_dir=output_dir)
    write_table(feat.stack_balances(pos, cards, "source"), f"{base}/balances")
    write_table(feat.approved_previous(prev), f"{base}/approved_previous")
    return spark.read.parquet(f"{base}/balances")


PREPARE_HISTORY_EXTRACTS_SQL = """
SELECT SK_ID_CURR, SK_ID_PREV, MONTHS_BALANCE, SK_DPD, SK_DPD_DEF, 'pos' AS source FROM pos_cash_balance
UNION ALL
SELECT SK_ID_CURR, SK_ID_PREV, MONTHS_BALANCE, SK_DPD, SK_DPD_DEF, 'card' AS source FROM credit_card_balance"""


def rule_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero in bureau-derived columns; zero car age for applicants without a car."""
    apps = load(spark, data_dir, "applications")
    return feat.rule_imputation(apps).select(ID, "AMT_REQ_CREDIT_BUREAU_YEAR", "OWN_CAR_AGE")


RULE_IMPUTATION_SQL = """
SELECT SK_ID_CURR, coalesce(AMT_REQ_CREDIT_BUREAU_YEAR, 0) AS AMT_REQ_CREDIT_BUREAU_YEAR,
  CASE WHEN OWN_CAR_AGE IS NULL AND FLAG_OWN_CAR = 'N' THEN 0 ELSE OWN_CAR_AGE END AS OWN_CAR_AGE
FROM applications"""
