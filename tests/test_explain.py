"""ICE curves of the fixed scorecard."""

from __future__ import annotations

import numpy as np

from riskcards.plans import explain as ex
from riskcards.plans import woe as wp


def test_ice_curves_are_centred_and_flat_or_falling(spark, sf001):
    got = ex.ice_curves(spark, sf001).toPandas()
    rows = got[got["SK_ID_CURR"].notna()]
    pdp = got[got["SK_ID_CURR"].isna()].sort_values("grid_index")
    assert rows["SK_ID_CURR"].nunique() == ex.ICE_ROWS
    assert len(rows) == ex.ICE_ROWS * ex.ICE_POINTS and len(pdp) == ex.ICE_POINTS
    assert (rows.loc[rows["grid_index"] == 0, "ice"].abs() < 1e-15).all()
    means = rows.groupby("grid_index")["ice"].mean().sort_index()
    assert np.allclose(means.to_numpy(), pdp["ice"].to_numpy())
    values = pdp["value"].to_numpy()
    assert np.all(np.diff(values) > 0)
    # The curves fall wherever the Train WoE of the EXT_SOURCE_2 fifths rises with the value.
    enc, _ = wp.fitted_fixed_woe(spark, sf001)
    t = enc.table[(enc.table["attribute"] == "EXT_SOURCE_2") & (enc.table["bin"] != "Missing")]
    woe = t.assign(b=t["bin"].astype(int)).sort_values("b")["woe"].to_numpy()
    if np.all(np.diff(woe) >= 0):
        for _, g in rows.groupby("SK_ID_CURR"):
            assert np.all(np.diff(g.sort_values("grid_index")["ice"].to_numpy()) <= 1e-12)


def test_sparse_counterfactuals_of_declined_applicants(spark, sf001):
    scores = {r.SK_ID_CURR: r.prob for r in wp.score_from_woe(spark, sf001).collect()}
    got = {r.SK_ID_CURR: r for r in ex.sparse_counterfactuals(spark, sf001).collect()}
    assert got and set(got) == {i for i, p in scores.items() if p > 0.1}
    assert all(r.new_prob <= 0.1 and 1 <= r.n_changed <= 4 for r in got.values() if r.found)
    changes = ex.counterfactual_changes(spark, sf001).toPandas()
    assert set(changes["SK_ID_CURR"]) == {i for i, r in got.items() if r.found}
    assert (changes.loc[changes["attribute"] == "CODE_GENDER", "change"] == 0).all()
    n_changed = changes[changes["change"] != 0].groupby("SK_ID_CURR").size()
    assert all(got[i].n_changed == n for i, n in n_changed.items())


def test_prototype_counterfactuals_consist_of_real_bins(spark, sf001):
    rows = wp.woe_transform_fixed_bins(spark, sf001).toPandas().set_index("SK_ID_CURR")
    got = ex.prototype_counterfactuals(spark, sf001).toPandas().set_index("SK_ID_CURR")
    declined = {r.SK_ID_CURR for r in wp.score_from_woe(spark, sf001).where("prob > 0.1").collect()}
    assert set(got.index) == declined and got["found"].any()
    hits = got[got["found"]]
    assert (hits["new_prob"] <= 0.1).all() and hits["n_changed"].between(1, 4).all()
    for a in rows.columns:
        assert set(hits[f"cf_{a}"]) <= set(rows[a])
    assert (hits["cf_CODE_GENDER"] == rows.loc[hits.index, "CODE_GENDER"]).all()
