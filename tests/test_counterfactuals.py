"""Sparse counterfactuals against brute-force search over change subsets."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from riskcards.operators import counterfactual as CF

COEF = {"a": -1.0, "b": -0.8, "c": -0.5, "d": -0.5}
MUTABLE = ["a", "b", "c"]  # d is immutable
BEST = {"a": 1.2, "b": 0.9, "c": 0.4}
INTERCEPT, CUTOFF = -0.3, 0.0


def _score(row: dict) -> float:
    return INTERCEPT + sum(COEF[k] * row[k] for k in COEF)


def test_fewest_changes_and_flags(spark):
    rng = np.random.default_rng(3)
    # Made-up WoE rows for the test, including rows no change can approve.
    rows = [{"id": i, **{k: float(rng.normal(-0.8, 0.9)) for k in COEF}} for i in range(400)]
    rows += [{"id": 1000, "a": 1.2, "b": 0.9, "c": 0.4, "d": -5.0}]
    df = spark.createDataFrame(rows).withColumn(
        "score", F.lit(INTERCEPT) + sum((F.lit(v) * F.col(k) for k, v in COEF.items()), F.lit(0.0))
    ).where(F.col("score") > CUTOFF)
    got = {r["id"]: r for r in CF.sparse_changes(df, "score", COEF, BEST, MUTABLE, CUTOFF).collect()}
    assert 1000 in got and got[1000]["found"] is False and got[1000]["n_changed"] is None
    declined = [r for r in rows if _score(r) > CUTOFF]
    assert set(got) == {r["id"] for r in declined}
    for r in declined:
        smallest = None
        for k in range(1, len(MUTABLE) + 1):
            for subset in itertools.combinations(MUTABLE, k):
                if _score(dict(r, **{a: BEST[a] for a in subset})) <= CUTOFF:
                    smallest = k
                    break
            if smallest:
                break
        g = got[r["id"]]
        assert g["found"] == (smallest is not None)
        if smallest is not None:
            assert g["n_changed"] == smallest
            assert g["new_score"] <= CUTOFF + 1e-12
            assert all(c["attribute"] != "d" for c in g["changes"])
            changed = dict(r, **{c["attribute"]: c["new_value"] for c in g["changes"]})
            assert abs(_score(changed) - g["new_score"]) < 1e-9
    table = CF.change_table(CF.sparse_changes(df, "score", COEF, BEST, MUTABLE, CUTOFF), "id", list(COEF)).toPandas()
    for _, g in table.groupby("id"):
        assert sorted(g["rank"]) == list(range(1, len(COEF) + 1))
        top = g.sort_values("rank").iloc[0]
        assert top["abs_change"] == g["abs_change"].max()
        assert (g.loc[g["attribute"] == "d", "change"] == 0).all()
