"""Exact quantiles against pandas on rows the test builds: heavy ties, nulls, tiny groups."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from riskcards.functions.ranking import exact_quantiles
from riskcards.operators.sampling import sample_n, split_train_test


@pytest.mark.parametrize("accuracy", [100, 10_000, 100_000])
def test_exact_quantiles_match_pandas(spark, accuracy):
    rng = np.random.default_rng(5)
    groups = []
    for g, n in (("a", 5000), ("b", 7), ("c", 1), ("d", 3000)):
        v = rng.normal(size=n)
        if g == "d":
            v = np.round(v, 1)  # few distinct values, heavy ties
            v[: n // 3] = 0.0  # one value holds a third of the group
        groups.append(pd.DataFrame({"g": g, "v": v}))
    pdf = pd.concat(groups + [pd.DataFrame({"g": ["a", "e"], "v": [np.nan, np.nan]})], ignore_index=True)
    probs = [0.0, 0.01, 0.25, 0.5, 0.7, 0.99, 1.0]
    df = spark.createDataFrame(pdf.astype({"v": object}).where(pdf.notna(), None))
    got = exact_quantiles(df, ["g"], "v", probs, accuracy=accuracy).toPandas()
    for g, sub in pdf.groupby("g"):
        vals = sub["v"].dropna()
        res = got[got["g"] == g].sort_values("q_index")["quantile"].to_numpy(dtype=float)
        if vals.empty:
            assert np.isnan(res).all()
        else:
            assert np.allclose(res, vals.quantile(probs, interpolation="linear").to_numpy(), rtol=0, atol=1e-12), g


def test_equal_infinite_neighbours_give_infinity(spark):
    df = spark.createDataFrame([(1.0,), (float("inf"),), (float("inf"),), (float("inf"),)], "v double")
    assert exact_quantiles(df, [], "v", [0.5]).first()["quantile"] == float("inf")


def test_split_shares_are_exact_and_only_ids_and_labels_are_shuffled(spark):
    rows = [(i, None if i % 50 == 0 else int(i % 7 == 0), "x") for i in range(3001)]
    split = split_train_test(spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, wide string"))
    counts = {(r["TARGET"], r["dataset"]): r["count"] for r in split.groupBy("TARGET", "dataset").count().collect()}
    for label in (0, 1):
        n = sum(r[1] == label for r in rows)
        assert counts[label, "Test"] == int(0.3 * n + 0.5) and counts[label, "Train"] == n - counts[label, "Test"]
    assert counts[None, None] == sum(r[1] is None for r in rows)
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert not any("wide" in line for line in plan.splitlines() if "Exchange" in line or "Sort" in line)


@pytest.mark.parametrize("n", [0, 1, 500, 5000])
def test_sample_has_the_exact_size(spark, n):
    df = spark.range(1000).withColumnRenamed("id", "SK_ID_CURR")
    assert sample_n(df, n, seed=3).distinct().count() == min(n, 1000)
