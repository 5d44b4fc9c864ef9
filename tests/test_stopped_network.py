"""The network's gradient, stopping rule and repeatability."""

from __future__ import annotations

import numpy as np

from riskcards.operators import stopped_network as N


def _loss(weights, x, y):
    p = N.probabilities(weights, x)
    into, _, out, _ = N._split(weights, x.shape[1])
    return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)) + N.SHRINK / 2 / len(y) * ((into**2).sum() + (out**2).sum())


def test_gradient_matches_differences():
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(20, 3)), rng.integers(0, 2, 20).astype(float)
    weights = rng.normal(size=3 * 4 + 4 + 4 + 1)
    steps = np.eye(len(weights)) * 1e-6
    want = [(_loss(weights + s, x, y) - _loss(weights - s, x, y)) / 2e-6 for s in steps]
    assert np.allclose(N.gradient(weights, x, y), want, atol=1e-6)


def test_stops_after_ten_epochs_without_gain():
    falling = [1 - 0.01 * i for i in range(30)]
    assert not N.stop_at(falling)
    assert not N.stop_at(falling + [0.71] * 9)
    assert N.stop_at(falling + [0.71] * 10)


def test_learns_a_curve_and_repeats_it(spark, monkeypatch):
    # made-up rows: risk is high at both ends of x, which no straight line can tell
    monkeypatch.setattr(N, "SHARD_ROWS", 1500)
    rng = np.random.default_rng(2)
    x = rng.uniform(-2, 2, 4000)
    y = (np.abs(x) > 1).astype(int)
    df = spark.createDataFrame([(i, float(a), int(b)) for i, (a, b) in enumerate(zip(x, y))], "id long, x double, y int")
    first = N.fit_stopped_network(df, "id", ["x"], "y", hidden=20, max_epochs=25, rate=0.02)
    again = N.fit_stopped_network(df.repartition(5), "id", ["x"], "y", hidden=20, max_epochs=25, rate=0.02)
    assert (first.weights == again.weights).all()
    scored = first.prob(df).toPandas()
    assert ((scored["prob"] > 0.5) == scored["y"]).mean() > 0.95
    assert len(N.fit_stopped_network(df.limit(0), "id", ["x"], "y").losses) == 0
