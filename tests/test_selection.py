"""Stepwise logit selection against exhaustive search on rows the test builds."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd

from riskcards.operators import logit as L
from riskcards.operators import selection as SEL


def _numpy_ll(x: np.ndarray, y: np.ndarray) -> float:
    x = np.column_stack([np.ones(len(y)), x]) if x.size else np.ones((len(y), 1))
    b = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p))
        b += step
        if np.max(np.abs(step)) < 1e-12:
            break
    eta = x @ b
    return float(np.sum(y * eta - np.logaddexp(0, eta)))


def test_stepwise_finds_best_subset(spark):
    rng = np.random.default_rng(11)
    n = 3000
    # Made-up features: two informative, two noise, one correlated copy.
    x = rng.normal(size=(n, 4))
    x = np.column_stack([x, x[:, 0] + 0.3 * rng.normal(size=n)])
    y = (rng.random(n) < 1 / (1 + np.exp(-(-1.0 - 1.2 * x[:, 0] + 0.8 * x[:, 1])))).astype(float)
    feats = ["a", "b", "c", "d", "e"]
    pdf = pd.DataFrame(x, columns=feats).assign(TARGET=y)
    data = SEL.counts_frame(spark.createDataFrame(pdf), feats, "TARGET")
    # Candidate fits agree with the single-model Newton fit.
    one = SEL.fit_together(data, feats, [SEL.Candidate(("a", "b"), np.zeros(3))])[0]
    ref = L.fit_logit(data, ["a", "b"])
    assert np.allclose(one.beta, ref.coef, atol=1e-6) and abs(one.ll - ref.log_likelihood) < 1e-6
    model, history = SEL.stepwise(data, feats, 2.0)
    best = min(
        (s for k in range(len(feats) + 1) for s in itertools.combinations(range(len(feats)), k)),
        key=lambda s: -2 * _numpy_ll(x[:, list(s)], y) + 2 * (len(s) + 1),
    )
    assert set(model.terms) == {feats[i] for i in best}
    assert history[0]["action"] == "start" and all(h["criterion"] >= model.ll * -2 for h in history[1:])
    final, dropped = SEL.drop_positive_slopes(data, feats, model, feats)
    assert all(b <= 0 for t, b in zip(final.terms, final.beta[1:]))
    assert "b" in dropped
