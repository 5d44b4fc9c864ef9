"""History-table jobs, readable tables and paired model comparison on small cases and by their laws."""

from __future__ import annotations

import math

import numpy as np
import pytest

from riskcards.plans import features as fp
from riskcards.plans import history as hp
from riskcards.plans.handover import readable_applications, readable_names
from riskcards.plans.history_scorecard import card_drift
from riskcards.plans.trees import paired_gini_tests


def test_audit_counts_equal_rows_as_written(spark):
    nan = math.nan
    rows = [(1, 0.0, "a", 1), (1, -0.0, "a", 1), (1, None, "a", 0), (1, nan, "a", 0), (1, nan, "a", 0), (7, 2.0, "a ", 0), (7, 2.0, "a", 0), (7, 2.0, "A", 2), (None, 1.0, "a", 0)]
    table = spark.createDataFrame(rows, "SK_ID_CURR long, x double, t string, day int").repartition(3)
    known = spark.createDataFrame([(1,), (2,), (3,)], "SK_ID_CURR long")
    got = hp.audit_table(table, known, "day > 0").first().asDict()
    assert got == {"n_rows": 9, "n_repeated": 2, "n_orphans": 4, "n_late": 3, "n_without_history": 2, "largest_applicant": 1, "largest_share": 5 / 9}
    empty = hp.audit_table(table.where("day > 9"), known, "day > 0").first()
    assert tuple(empty) == (0, 0, 0, 0, 3, None, None)


def test_audit_deals_rows_out_before_it_compares_them(spark, monkeypatch):
    monkeypatch.setattr(hp, "ROWS_PER_TASK", 4)
    rows = [(i % 5 or None, x, t, i % 3) for i in range(15) for x in (0.0, -0.0, math.nan, None) for t in ("a", None)]
    table = spark.createDataFrame(rows, "SK_ID_CURR long, x double, t string, day int").repartition(3)
    got = hp.audit_table(table, spark.createDataFrame([(1,), (None,)], "SK_ID_CURR long"), "day > 1")
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert f"], {len(rows) // 4 + 1}" in plan and "RepartitionByExpression [SK_ID_CURR#" in plan
    assert tuple(got.first()) == (120, 30, 96, 40, 1, 1, 24 / 120)


def test_lookbacks_of_the_features_give_their_counts(spark, sf001):
    got = hp.choose_history_lookbacks(spark, sf001).toPandas().set_index(["measure", "months"]).sort_index()
    assert len(got) == 24 and (got.groupby("measure")["best"].sum() == 1).all()
    assert all(np.all(np.diff(g["n_applicants"]) >= 0) for _, g in got.groupby("measure"))
    for measure, months, job, column in [
        ("new_bureau", 12, fp.bureau_features, "N_BUREAU_LAST_YEAR"), ("new_loan", 12, fp.previous_loan_features, "N_PREV_LAST_YEAR"),
        ("overdue", 12, fp.delinquency_features, "N_HC_BAD_30_YR"), ("over_limit", 3, fp.card_features, "TIMES_CC_OVER_LIMIT_QRT"),
    ]:
        assert got.loc[(measure, months), "n_applicants"] == job(spark, sf001).where(f"{column} > 0").count()


def test_clashing_names_stay_as_they_are():
    names = {"a": "Income", "b": "INCOME", "c": "Outcome", "d": "e", "e": "Age", "f": "age", "g": "Own car"}
    assert readable_names(names, ["outcome"]) == {"a": "a", "b": "b", "c": "c", "d": "d", "e": "e", "f": "f", "g": "Own car"}


def test_readable_table_keeps_every_value(spark, sf0001, tmp_path):
    apps = spark.read.parquet(f"{sf0001}/applications.parquet")
    got = readable_applications(spark, sf0001, str(tmp_path))
    assert got.where("outcome_code <> TARGET").count() == 0 and len(got.columns) == len(apps.columns) + 2
    assert len({c.lower() for c in got.columns}) == len(got.columns)
    want = sorted(map(tuple, apps.drop("TARGET").fillna(-1.5).collect()), key=lambda r: r[0])
    back = got.drop("TARGET", "outcome", "outcome_code").fillna(-1.5)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == want


def test_paired_tests_against_all_pairs_of_rows(spark):
    rng = np.random.default_rng(9)
    y = (rng.random(300) < 0.3).astype(int)
    probs = {m: np.round(np.clip(0.3 * y * s + rng.random(300) * 0.7, 0, 1), 2) for m, s in (("one", 1.0), ("other", 0.4))} | {"same": None}
    probs["same"] = probs["one"] ** 3  # keeps order and ties
    rows = [(m, i, int(t), float(p)) for m, ps in probs.items() for i, (t, p) in enumerate(zip(y, ps))]
    got = {(r.model_a, r.model_b): r for r in paired_gini_tests(spark.createDataFrame(rows, "model string, SK_ID_CURR long, TARGET int, prob double")).collect()}
    assert set(got) == {("one", "other"), ("one", "same"), ("other", "same")}
    wins = {m: (p[y == 1][:, None] > p[y == 0]) + 0.5 * (p[y == 1][:, None] == p[y == 0]) for m, p in probs.items()}
    gap = wins["one"] - wins["other"]
    r = got["one", "other"]
    assert r.gini_a == pytest.approx(2 * wins["one"].mean() - 1) and r.difference == pytest.approx(2 * gap.mean())
    assert r.se == pytest.approx(2 * math.sqrt(gap.mean(1).var(ddof=1) / gap.shape[0] + gap.mean(0).var(ddof=1) / gap.shape[1]))
    assert r.p_value == pytest.approx(math.erfc(abs(r.difference / r.se) / math.sqrt(2)), rel=1e-6)
    same = got["one", "same"]
    assert same.difference == 0 and same.se == 0 and same.z is None and same.p_value is None


def test_one_class_has_no_gini(spark):
    rows = [(m, i, 0, 0.1 * i) for m in "ab" for i in range(4)]
    (r,) = paired_gini_tests(spark.createDataFrame(rows, "model string, SK_ID_CURR long, TARGET int, prob double")).collect()
    assert (r.gini_a, r.difference, r.se, r.z, r.p_value) == (None,) * 5


def test_drift_of_a_small_card(spark):
    rows = [("Train", 0, 0.1, 0), ("Train", 0, 0.1, 0), ("Train", 1, 0.2, 1), ("Train", 0, 0.2, 1), ("Test", 1, 0.3, 0), ("Test", 0, 0.5, 0), ("Test", 0, 0.25, 2)]
    got = {r.bin_id: r for r in card_drift(spark.createDataFrame(rows, "dataset string, TARGET int, prob double, A int"), ["A"]).collect()}
    assert [(got[b].train_count, got[b].test_count) for b in (0, 1, 2)] == [(2, 2), (2, 0), (0, 1)]
    assert got[0].psi == pytest.approx((2 / 3 - 0.5) * math.log(4 / 3)) and got[1].psi is None
    assert got[0].expected_rate == pytest.approx(0.4) and got[0].default_rate == 0.5 and got[1].default_rate is None


def test_roll_rates_deal_loans_to_tasks_of_bounded_size(spark, sf0001, monkeypatch):
    want = {tuple(r) for r in hp.delinquency_roll_rates(spark, sf0001).collect()}
    monkeypatch.setattr(hp, "ROWS_PER_TASK", 500)
    rates = hp.delinquency_roll_rates(spark, sf0001)
    rows = sum(spark.read.parquet(f"{sf0001}/{t}.parquet").count() for t in ("pos_cash_balance", "credit_card_balance"))
    assert "SK_ID_PREV#" in (plan := rates._jdf.queryExecution().optimizedPlan().toString()) and f"], {rows // 500 + 1}" in plan
    assert {tuple(r) for r in rates.collect()} == want
