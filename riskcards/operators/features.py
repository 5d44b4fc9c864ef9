"""Per-applicant features from application rows and credit-history tables.

History features are declared as specs (aggregate, predicate, default) and each
history table is reduced to one row per applicant in a single grouped aggregate
before it is joined to the applicants. Spark's partial aggregation combines the
rows of a hot applicant inside each map task, so an applicant holding a large
share of a table does not become one huge task; the join then sees one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import safe_ratio, time_of_day, workday
from ..functions.ranking import exact_quantiles

KEY = "SK_ID_CURR"


FIT = object()  # stands for a parameter that is yet to be fitted


@dataclass(frozen=True)
class HistoryFeature:
    """One per-entity aggregate of a child table.

    ``kind`` is ``count`` (rows where ``where`` holds and ``value`` is non-null),
    ``sum``, ``max``, ``min`` or ``avg`` of ``value`` over rows where ``where``
    holds. A NULL in a tested column makes the predicate fail for that row.
    ``default`` fills entities with no qualifying rows (``None`` keeps NULL).
    """

    name: str
    kind: str
    value: Column | None = None
    where: Column | None = None
    default: Any = None
    dtype: str | None = None

    def aggregate(self) -> Column:
        v = self.value if self.value is not None else F.lit(1)
        x = F.when(self.where, v) if self.where is not None else v
        if self.kind == "count":
            e = F.count(x)
        elif self.kind == "sum":
            e = F.sum(x)
        elif self.kind == "max":
            e = F.max(x)
        elif self.kind == "min":
            e = F.min(x)
        elif self.kind == "avg":
            e = F.avg(x)
        else:
            raise ValueError(f"unknown aggregate kind {self.kind!r}")
        return e.alias(self.name)

    def finish(self) -> Column:
        c = F.col(self.name)
        if self.default is not None:
            c = F.coalesce(c, F.lit(self.default))
        if self.dtype:
            c = c.cast(self.dtype)
        return c.alias(self.name)


def prefilter(child: DataFrame, specs: Sequence[HistoryFeature]) -> DataFrame:
    """Keep only child rows some spec can use, when that cannot change any result.

    That holds when every spec has a row predicate and a no-row default, and count
    specs default to 0: an entity whose rows all fail the predicates then gets the
    same value whether its rows are dropped or kept. The filter reaches the scan, so
    look-back windows and thresholds skip data instead of aggregating it."""
    if not specs or any(s.where is None or s.default is None for s in specs):
        return child
    if any(s.kind == "count" and s.default != 0 for s in specs):
        return child
    return child.where(reduce(lambda a, b: a | b, [s.where for s in specs]))


def aggregate_history(child: DataFrame, specs: Sequence[HistoryFeature], key: str = KEY) -> DataFrame:
    """One row per key of ``child`` with every spec's raw aggregate (one shuffle)."""
    return prefilter(child, specs).groupBy(key).agg(*[s.aggregate() for s in specs])


def attach_history(
    entities: DataFrame, child: DataFrame, specs: Sequence[HistoryFeature], key: str = KEY
) -> DataFrame:
    """Left-join the aggregated child table to ``entities`` and apply no-row defaults.

    Child rows whose key is not among the entities are ignored.
    """
    agg = aggregate_history(child, specs, key)
    joined = entities.join(agg, key, "left")
    names = {s.name for s in specs}
    return joined.select(*[F.col(c) for c in entities.columns if c not in names], *[s.finish() for s in specs])


def history_features(entities: DataFrame, child: DataFrame, specs: Sequence[HistoryFeature], key: str = KEY) -> DataFrame:
    """``key`` plus the spec columns, one row per entity."""
    return attach_history(entities.select(key), child, specs, key)


# Bureau credits reported by other lenders.
def bureau_specs() -> list[HistoryFeature]:
    bid = F.col("SK_ID_BUREAU")
    active = F.col("CREDIT_ACTIVE") == "Active"
    return [
        HistoryFeature("N_BUREAU_ACTIVE", "count", bid, active, 0, "bigint"),
        HistoryFeature("N_BUREAU_LAST_YEAR", "count", bid, F.col("DAYS_CREDIT") >= -365, 0, "bigint"),
        HistoryFeature("AGE_LAST_BUREAU", "max", F.col("DAYS_CREDIT"), None, -2922, "int"),
        HistoryFeature("AGE_BUREAU", "min", F.col("DAYS_CREDIT"), None, 0, "int"),
        HistoryFeature("BUREAU_EXP", "sum", F.col("AMT_CREDIT_SUM"), active, 0.0, "double"),
        HistoryFeature("N_BUREAU_CURR_BAD_30", "count", bid, F.col("CREDIT_DAY_OVERDUE") >= 30, 0, "bigint"),
        HistoryFeature("N_BUREAU_CURR_BAD_60", "count", bid, F.col("CREDIT_DAY_OVERDUE") >= 60, 0, "bigint"),
    ]


def approved_previous(previous: DataFrame) -> DataFrame:
    """Earlier applications whose status is exactly 'Approved' (case and spaces count)."""
    return previous.where(F.col("NAME_CONTRACT_STATUS") == "Approved")


# Earlier applications with this lender, already filtered to approved ones.
def previous_specs() -> list[HistoryFeature]:
    pid = F.col("SK_ID_PREV")
    running = F.col("DAYS_TERMINATION") >= 0
    return [
        HistoryFeature("N_PREV_ACTIVE", "count", pid, running, 0, "bigint"),
        HistoryFeature("N_PREV_LAST_YEAR", "count", pid, F.col("DAYS_DECISION") >= -365, 0, "bigint"),
        HistoryFeature("AGE_LAST_HC", "max", F.col("DAYS_DECISION"), None, -2922, "int"),
        HistoryFeature("AGE_HC", "min", F.col("DAYS_DECISION"), None, 0, "int"),
        HistoryFeature("HC_EXP", "sum", F.col("AMT_CREDIT"), running, 0.0, "double"),
    ]


BALANCE_COLUMNS = ["SK_ID_CURR", "SK_ID_PREV", "MONTHS_BALANCE", "SK_DPD", "SK_DPD_DEF"]


def stack_balances(pos: DataFrame, cards: DataFrame, source_col: str | None = "source") -> DataFrame:
    """Stack the monthly cash and card balances on their five shared columns.

    Repeated rows are kept; ``source`` tells 'pos' from 'card' rows.
    """
    a = pos.select(*BALANCE_COLUMNS)
    b = cards.select(*BALANCE_COLUMNS)
    if source_col:
        a = a.withColumn(source_col, F.lit("pos"))
        b = b.withColumn(source_col, F.lit("card"))
    return a.unionByName(b)


# Loan-months 30+ days past due over the stacked balances; rows are counted, not loans.
def delinquency_specs() -> list[HistoryFeature]:
    late = F.col("SK_DPD_DEF") >= 30
    m = F.col("MONTHS_BALANCE")
    return [
        HistoryFeature("N_HC_BAD_30_CURR", "count", F.lit(1), late & (m >= -1), 0, "bigint"),
        HistoryFeature("N_HC_BAD_30_QRT", "count", F.lit(1), late & (m >= -3), 0, "bigint"),
        HistoryFeature("N_HC_BAD_30_YR", "count", F.lit(1), late & (m >= -12), 0, "bigint"),
    ]


def card_ratio_for_median(balance: Column, limit: Column) -> Column:
    """Balance over limit where a positive (negative) balance over a zero limit is
    +infinity (-infinity); 0/0 and missing operands are NULL."""
    return (
        F.when(limit != 0, balance / limit)
        .when((limit == 0) & (balance > 0), F.lit(float("inf")))
        .when((limit == 0) & (balance < 0), F.lit(float("-inf")))
    )


def fit_utilisation_median(cards: DataFrame) -> float | None:
    """Median of the card ratio over all rows of the table (all months), infinities
    included, undefined ratios left out. It is a fitted parameter of the utilisation
    feature; pass it back to :func:`card_utilisation` to score new data."""
    ratios = cards.select(
        card_ratio_for_median(F.col("AMT_BALANCE"), F.col("AMT_CREDIT_LIMIT_ACTUAL")).alias("r")
    )
    row = exact_quantiles(ratios, [], "r", [0.5]).select("quantile").first()
    return None if row is None else row[0]


def card_utilisation(cards: DataFrame, median: float | None = None) -> DataFrame:
    """Add ``utilisation``: balance over limit when finite, else the fitted median."""
    return with_utilisation(cards, fit_utilisation_median(cards) if median is None else median)


def with_utilisation(cards: DataFrame, median: float | None) -> DataFrame:
    """:func:`card_utilisation` with a median that is already known, or NULL if there is none."""
    finite = F.when(F.col("AMT_CREDIT_LIMIT_ACTUAL") != 0, F.col("AMT_BALANCE") / F.col("AMT_CREDIT_LIMIT_ACTUAL"))
    return cards.withColumn("utilisation", F.coalesce(finite, F.lit(median).cast("double")))


# Card features of the last month and quarter, over rows that carry ``utilisation``.
def card_specs() -> list[HistoryFeature]:
    m = F.col("MONTHS_BALANCE")
    bal, lim = F.col("AMT_BALANCE"), F.col("AMT_CREDIT_LIMIT_ACTUAL")
    return [
        HistoryFeature("COUNT_ACTIVE_CC_CURR", "count", F.lit(1), (m == -1) & (bal > 1e-8), 0, "bigint"),
        HistoryFeature("COUNT_CC_OVER_LIMIT_CURR", "count", F.lit(1), (m == -1) & (bal > lim), 0, "bigint"),
        HistoryFeature("TIMES_CC_OVER_LIMIT_QRT", "count", F.lit(1), (m >= -3) & (bal > lim), 0, "bigint"),
        HistoryFeature("CC_PROP_CONS_CURR", "avg", F.col("utilisation"), m == -1, None, "double"),
        HistoryFeature("CC_PROP_CONS_QRT", "avg", F.col("utilisation"), m >= -3, None, "double"),
    ]


ROW_FEATURES = ["LTV", "LB_Credit_Length", "Credit_to_Inc", "DAYTIME_PROCESS_START", "WORKDAY_PROCESS_START"]


def application_row_features(apps: DataFrame, drop_time_columns: bool = True) -> DataFrame:
    """Three credit ratios, the time-of-day band and the workday flag.

    Ratios are NULL when an operand is NULL or the divisor is 0. The hour and
    weekday they are derived from are dropped unless ``drop_time_columns`` is off.
    """
    out = apps.withColumns(
        {
            "LTV": safe_ratio("AMT_CREDIT", "AMT_GOODS_PRICE"),
            "LB_Credit_Length": safe_ratio("AMT_CREDIT", "AMT_ANNUITY"),
            "Credit_to_Inc": safe_ratio("AMT_CREDIT", "AMT_INCOME_TOTAL"),
            "DAYTIME_PROCESS_START": time_of_day("HOUR_APPR_PROCESS_START"),
            "WORKDAY_PROCESS_START": workday("WEEKDAY_APPR_PROCESS_START"),
        }
    )
    if drop_time_columns:
        out = out.drop("HOUR_APPR_PROCESS_START", "WEEKDAY_APPR_PROCESS_START")
    return out


def add_history_features(
    apps: DataFrame,
    bureau: DataFrame,
    previous: DataFrame,
    pos: DataFrame,
    cards: DataFrame,
    utilisation_median: float | None | object = FIT,
    key: str = KEY,
) -> DataFrame:
    """All twenty history features, then the two exposure-to-income ratios.

    Each history table is aggregated once on ``key``; the four aggregates arrive
    hash-partitioned on the key, so the chain of left joins needs no further
    exchange of the aggregated sides. Late months are counted in each balance table and
    then added up. ``BUREAU_EXP`` and ``HC_EXP`` are consumed by the ratios and dropped.

    ``utilisation_median`` replaces undefined card utilisation. It is fitted on ``cards`` if it
    is not given; with ``None`` undefined utilisation stays NULL.
    """
    if utilisation_median is FIT:
        utilisation_median = fit_utilisation_median(cards)
    out = attach_history(apps, bureau, bureau_specs(), key)
    out = attach_history(out, approved_previous(previous), previous_specs(), key)
    late = delinquency_specs()
    late_cards = [replace(s, name=f"{s.name}_CARDS") for s in late]
    out = attach_history(out, pos, late, key)
    out = attach_history(out, with_utilisation(cards, utilisation_median), [*late_cards, *card_specs()], key)
    out = out.withColumns({s.name: F.col(s.name) + F.col(c.name) for s, c in zip(late, late_cards)}).drop(*[c.name for c in late_cards])
    out = out.withColumns(
        {
            "EXP_TO_INC": safe_ratio(F.col("BUREAU_EXP") + F.col("HC_EXP"), "AMT_INCOME_TOTAL"),
            "BUREAU_EXP_TO_INC": safe_ratio("BUREAU_EXP", "AMT_INCOME_TOTAL"),
        }
    )
    return out.drop("BUREAU_EXP", "HC_EXP")


def rule_imputation(df: DataFrame, bureau_token: str = "BUREAU") -> DataFrame:
    """Fill by fixed rules: 0 in every column whose name contains ``bureau_token``
    (case-sensitive), and 0 car age when the applicant owns no car."""
    fills = {c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)) for c in df.columns if bureau_token in c}
    if "OWN_CAR_AGE" in df.columns and "FLAG_OWN_CAR" in df.columns:
        fills["OWN_CAR_AGE"] = F.when(
            F.col("OWN_CAR_AGE").isNull() & (F.col("FLAG_OWN_CAR") == "N"), F.lit(0.0)
        ).otherwise(F.col("OWN_CAR_AGE"))
    return df.withColumns(fills)
