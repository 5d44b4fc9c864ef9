"""The saved history scorecard: laws of its points, and scores that depend on the applicant alone."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from riskcards.operators.card import Card
from riskcards.plans import features as fp
from riskcards.plans import history_scorecard as hs
from riskcards.plans.common import applications_split

TABLES = ("applications", *hs.HISTORY, "attribute_catalog")


@pytest.fixture(scope="module")
def saved(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("card"))
    return folder, hs.fit_history_card(spark, sf001, folder)


def test_points_add_up(spark, sf001, saved):
    folder, card = saved
    bins, f = card.bins, -20 / math.log(2)
    n_train = applications_split(spark, sf001).where("dataset = 'Train'").count()
    assert len(bins) and (bins.groupby("attribute")["count"].sum() == n_train).all()
    k = bins["attribute"].nunique()
    applied = bins["woe"].where(bins["kind"] != "missing", 0.0)
    assert np.allclose(bins["points"], f * bins["coefficient"] * applied + (f * card.intercept + 600) / k)
    assert (bins.groupby("attribute")["coefficient"].nunique() == 1).all() and (bins["coefficient"] <= 0).all()
    assert {r.dataset for r in spark.read.parquet(f"{folder}/*/gini").collect()} == {"Train", "Test"}
    assert "ORGANIZATION_TYPE" in {r.attribute for r in spark.read.parquet(f"{folder}/*/unclassified").collect()}


def test_saved_card_scores_each_applicant_alone(spark, sf001, saved, tmp_path):
    folder, card = saved
    loaded = Card.current(spark, folder)
    assert loaded.utilisation_median == card.utilisation_median and np.allclose(loaded.bins["points"], card.bins["points"])
    scores = {r.SK_ID_CURR: r for r in hs.score_applicants(spark, sf001, loaded).collect()}
    assert len(scores) == spark.read.parquet(f"{sf001}/applications.parquet").count()
    some = [100_000, 100_007, 100_013]  # the first holds a tenth of a history table
    for name in TABLES:
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        if "SK_ID_CURR" in table.columns:
            table = table.where(F.col("SK_ID_CURR").isin(some))
        if name == "applications":
            table = table.withColumn("TARGET", F.lit(None).cast("int"))  # outcomes are unknown when scoring
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    alone = hs.score_applicants(spark, str(tmp_path), loaded).collect()
    assert {r.SK_ID_CURR: r for r in alone} == {i: scores[i] for i in some}
    for r in scores.values():
        assert r.prob == pytest.approx(1 / (1 + 2 ** ((r.score - 600) / 20)))


def invented_card() -> Card:
    """A made-up card of one number and one text attribute."""
    rows = [
        ("A", 0, "regular", -math.inf, 5.0, None, 60, 12, -0.5), ("A", 1, "regular", 5.0, math.inf, None, 30, 3, 0.4), ("A", 2, "missing", None, None, ["Missing"], 10, 1, 0.2),
        ("B", 0, "regular", None, None, ["x", "y"], 50, 4, 0.3), ("B", 1, "other", None, None, ["z"], 50, 12, -0.3),
    ]
    table = pd.DataFrame(rows, columns=["attribute", "bin_id", "kind", "lower", "upper", "categories", "count", "event", "woe"])
    return Card.from_fit(table, {"A": -1.0, "B": -0.5}, -2.0, 0.3)


def test_bins_nulls_unknown_levels_and_reasons(spark):
    card, f = invented_card(), -20 / math.log(2)
    rows = [(1, 4.9, "x"), (2, 5.0, "z"), (3, None, "new"), (4, 7.0, "y"), (5, 1.0, None)]
    got = {r.id: r for r in card.score(spark.createDataFrame(rows, "id long, A double, B string"), ["id"]).collect()}
    for i, a, b, reasons in [(1, -0.5, 0.3, ["A"]), (2, 0.4, -0.3, ["B"]), (3, 0, 0, ["A", "B"]), (4, 0.4, 0.3, []), (5, -0.5, 0, ["A", "B"])]:
        assert got[i].score == pytest.approx(f * (-2.0 - a - 0.5 * b) + 600) and got[i].reasons == reasons
    with pytest.raises(ValueError, match="B"):
        card.score(spark.createDataFrame([(1, 2.0)], "id long, A double"), ["id"])


def test_last_published_card_is_current(spark, tmp_path):
    first = invented_card()
    first.publish(spark, str(tmp_path), "one")
    Card(first.bins[first.bins["attribute"] == "A"], -1.5, None).publish(spark, str(tmp_path), "two")
    first.bin_frame(spark).write.parquet(f"{tmp_path}/three/bins")  # a run that was cut off
    current = Card.current(spark, str(tmp_path))
    assert (current.intercept, current.utilisation_median, set(current.bins["attribute"])) == (-1.5, None, {"A"})


def test_selected_attributes_keep_special_codes_apart(spark, sf001, tmp_path):
    apps = spark.read.parquet(f"{sf001}/applications.parquet")
    got = hs.select_binned_attributes(spark, sf001, str(tmp_path)).toPandas()
    assert (got.groupby("attribute")["count"].sum() == apps.count()).all()
    special = got[got["kind"] == "special"]
    assert list(special["attribute"]) == ["DAYS_EMPLOYED"] and special["count"].iloc[0] == apps.where("DAYS_EMPLOYED = 365243").count()
    kept = set(got.loc[got["selected"], "attribute"])
    written = spark.read.parquet(f"{tmp_path}/selected_attributes-*/*/woe")
    assert set(written.columns) == {"SK_ID_CURR", "TARGET"} | kept and written.count() == apps.count()


def test_feature_table_agrees_with_single_features(spark, sf0001, tmp_path):
    table = fp.build_feature_table(spark, sf0001, str(tmp_path)).toPandas().set_index("SK_ID_CURR").sort_index()
    for part in (fp.delinquency_features, fp.card_features, fp.bureau_features, fp.previous_loan_features):
        want = part(spark, sf0001).toPandas().set_index("SK_ID_CURR").sort_index()
        same = [c for c in want if c in table]
        assert same and np.allclose(table[same].astype(float), want[same].astype(float), equal_nan=True)
