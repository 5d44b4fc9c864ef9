"""Jobs on the credit-history tables themselves: quality, look-backs and delinquency over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import features as feat
from ..operators.features import HistoryFeature
from ..operators.woe import with_woe_stats
from ..sources.tables import SCHEMAS, table_path
from .common import ID, load

# When a row of each history table is dated after the application.
LATE = {
    "bureau": "DAYS_CREDIT > 0",
    "previous_application": "DAYS_DECISION > 0",
    "pos_cash_balance": "MONTHS_BALANCE > -1",
    "credit_card_balance": "MONTHS_BALANCE > -1",
}

ROWS_PER_TASK = 500_000


def audit_table(rows: DataFrame, applicants: DataFrame, late: str) -> DataFrame:
    """One row of counts on a history table; ``applicants`` holds the known ``SK_ID_CURR``, each once.

    Each applicant's rows are counted first, so a heavy applicant is one row by the time the two tables meet.
    """
    own = rows.groupBy(ID).agg(F.count("*").alias("n"), F.count_if(F.expr(late)).alias("late"))
    # a row without an applicant's id belongs to no application
    met = own.withColumn("here", F.lit(True)).join(applicants.select(F.col(ID).alias("known")), F.col(ID) == F.col("known"), "full")
    largest = F.max(F.when(F.col("here"), F.struct("n", (-F.col(ID)).alias("id"))))
    total = met.agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("known").isNull(), F.col("n"))).alias("n_orphans"),
        F.sum("late").alias("n_late"), F.count_if(F.col("here").isNull()).alias("n_without_history"), largest.alias("largest"),
    )
    # Most rows differ, so they are dealt out before they are compared: no task holds more than its share of them.
    different = rows.repartition(rows.count() // ROWS_PER_TASK + 1, *rows.columns).distinct().agg(F.count("*").alias("n_different"))
    total = total.crossJoin(different).withColumn("n_repeated", F.col("n_rows") - F.col("n_different"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_repeated", "n_orphans", "n_late", "n_without_history")]
    return total.select(*counts, (-F.col("largest.id")).alias("largest_applicant"), (F.col("largest.n") / F.col("n_rows")).alias("largest_share"))


def audit_history_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows of each history table are repeated, belong to no application or date from after it."""
    applicants = load(spark, data_dir, "applications").select(ID).distinct()
    parts = []
    for name, late in LATE.items():
        rows = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))  # as stored: NaN is not null here
        parts.append(audit_table(rows, applicants, late).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def _audit_sql(name: str, late: str) -> str:
    return f"""
SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS n_rows,
  (SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS n_repeated,
  (SELECT count(*) FROM {name} h WHERE NOT EXISTS (SELECT 1 FROM applications a WHERE a.SK_ID_CURR = h.SK_ID_CURR)) AS n_orphans,
  (SELECT count(*) FROM {name} WHERE {late}) AS n_late,
  (SELECT count(*) FROM applications a WHERE NOT EXISTS (SELECT 1 FROM {name} h WHERE a.SK_ID_CURR = h.SK_ID_CURR)) AS n_without_history,
  (SELECT SK_ID_CURR FROM {name} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS largest_applicant,
  (SELECT count(*) FROM {name} GROUP BY SK_ID_CURR ORDER BY 1 DESC LIMIT 1) / (SELECT count(*) FROM {name}) AS largest_share"""


AUDIT_HISTORY_TABLES_SQL = " UNION ALL ".join(_audit_sql(name, late) for name, late in LATE.items())


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often loans recover, stay or get worse from one month to the next, by source and days overdue."""
    rows = feat.stack_balances(load(spark, data_dir, "pos_cash_balance"), load(spark, data_dir, "credit_card_balance"), "source")
    # A loan's rows meet in one task, and tasks hold about as many rows whatever the size of the tables.
    rows = rows.select("source", "SK_ID_PREV", "MONTHS_BALANCE", "SK_DPD_DEF").repartition(rows.count() // ROWS_PER_TASK + 1, "source", "SK_ID_PREV")
    months = rows.groupBy("source", "SK_ID_PREV", "MONTHS_BALANCE").agg(F.max("SK_DPD_DEF").alias("days"))
    days = F.col("days")
    state = F.when(days >= 60, "60+").when(days >= 30, "30-59").when(days >= 1, "1-29").otherwise("0")
    loan = Window.partitionBy("source", "SK_ID_PREV").orderBy("MONTHS_BALANCE")  # one row per month of the loan
    pairs = months.withColumn("from_state", state).select(
        "source", "from_state", F.lead("from_state").over(loan).alias("to_state"), (F.lead("MONTHS_BALANCE").over(loan) - F.col("MONTHS_BALANCE")).alias("gap"),
    )
    n = pairs.where("gap = 1").groupBy("source", "from_state", "to_state").agg(F.count("*").alias("n"))
    return n.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("source", "from_state")))


DELINQUENCY_ROLL_RATES_SQL = """
WITH stacked AS (
  SELECT 'pos' AS source, SK_ID_PREV AS loan, MONTHS_BALANCE AS month, SK_DPD_DEF AS days FROM pos_cash_balance
  UNION ALL SELECT 'card', SK_ID_PREV, MONTHS_BALANCE, SK_DPD_DEF FROM credit_card_balance
),
months AS (
  SELECT source, loan, month, CASE WHEN max(days) >= 60 THEN '60+' WHEN max(days) >= 30 THEN '30-59' WHEN max(days) >= 1 THEN '1-29' ELSE '0' END AS state
  FROM stacked GROUP BY 1, 2, 3
),
pairs AS (
  SELECT a.source, a.state AS from_state, b.state AS to_state, count(*) AS n
  FROM months a JOIN months b ON a.source = b.source AND a.loan = b.loan AND b.month = a.month + 1 GROUP BY 1, 2, 3
)
SELECT *, n / sum(n) OVER (PARTITION BY source, from_state) AS share FROM pairs"""


LOOKBACKS = (1, 3, 6, 12, 24, 60)  # months
MOST = 3  # counts from here on share a bin


def _lookback_counts(name: str, value: Column, where: Column, age: str, days: bool) -> list[HistoryFeature]:
    """One count for each look-back; ``age`` holds negative offsets in days or months."""
    first = [-365 * m / 12 if days else -m for m in LOOKBACKS]
    return [HistoryFeature(f"{name}_{m}", "count", value, where & (F.col(age) >= f), 0, "bigint") for m, f in zip(LOOKBACKS, first)]


def choose_history_lookbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far back each history count should look: information value of the count for look-backs of 1 to 60 months."""
    always = F.lit(True)
    late = _lookback_counts("overdue", F.lit(1), F.col("SK_DPD_DEF") >= 30, "MONTHS_BALANCE", False)
    over = _lookback_counts("over_limit", F.lit(1), F.col("AMT_BALANCE") > F.col("AMT_CREDIT_LIMIT_ACTUAL"), "MONTHS_BALANCE", False)
    balances = feat.stack_balances(load(spark, data_dir, "pos_cash_balance"), load(spark, data_dir, "credit_card_balance"), None)
    table = load(spark, data_dir, "applications").select(ID, "TARGET")
    for rows, specs in (
        (load(spark, data_dir, "bureau"), _lookback_counts("new_bureau", F.col("SK_ID_BUREAU"), always, "DAYS_CREDIT", True)),
        (feat.approved_previous(load(spark, data_dir, "previous_application")), _lookback_counts("new_loan", F.col("SK_ID_PREV"), always, "DAYS_DECISION", True)),
        (balances, late),
        (load(spark, data_dir, "credit_card_balance"), over),
    ):
        table = feat.attach_history(table, rows, specs)
    counts = [F.struct(F.lit(f"{name}_{m}").alias("attribute"), F.col(f"{name}_{m}").alias("n")) for name in ("new_bureau", "new_loan", "overdue", "over_limit") for m in LOOKBACKS]
    long = table.select("TARGET", F.explode(F.array(*counts)).alias("x")).groupBy("x.attribute", F.least("x.n", F.lit(MOST)).alias("bin"))
    bins = with_woe_stats(long.agg(F.count("*").alias("count"), F.sum("TARGET").cast("long").alias("event")))
    iv = bins.groupBy("attribute").agg(F.sum(F.when(F.col("bin") > 0, F.col("count")).otherwise(0)).alias("n_applicants"), F.sum("iv").alias("iv"))
    iv = iv.select(
        F.regexp_replace("attribute", "_[0-9]+$", "").alias("measure"), F.regexp_extract("attribute", "[0-9]+$", 0).cast("int").alias("months"), "n_applicants", "iv"
    )
    order = Window.partitionBy("measure").orderBy(F.round("iv", 9).desc(), "months")
    return iv.withColumn("best", F.row_number().over(order) == 1)
