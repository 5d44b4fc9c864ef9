"""Networks fitted to summaries of rows, and their part in the grid search."""

from __future__ import annotations

import numpy as np
import pytest

from riskcards.operators import network as NN
from riskcards.plans import trees as tp
from riskcards.plans import tuning


@pytest.fixture(scope="module")
def invented():
    """Made-up distinct inputs with counts; events are frequent where both inputs have the same sign."""
    x = np.array([[a, b] for a in (-1.0, 1.0) for b in (-1.0, 1.0)])
    return x, np.array([50.0, 30.0, 40.0, 60.0]), np.array([45.0, 3.0, 4.0, 54.0])


def test_summary_fits_like_its_rows(invented):
    x, n, events = invented
    rows, y = np.repeat(x, n.astype(int), axis=0), np.concatenate([[1.0] * int(e) + [0.0] * int(m - e) for m, e in zip(n, events)])
    for solver in ("gd", "l-bfgs"):
        short, long = NN.fit_network(x, n, events, 5, 10, solver=solver), NN.fit_network(rows, np.ones(len(y)), y, 5, 10, solver=solver)
        assert np.allclose(NN.network_prob(short, x), NN.network_prob(long, x), atol=1e-6)
    assert np.allclose(NN.network_prob(NN.fit_network(x, n, events), x), events / n, atol=0.02)


def test_gradient_is_the_slope_of_the_loss(invented):
    x, n, events = invented
    weights = NN.fit_network(x, n, events, 3, 0)
    slope = NN.loss_and_gradient(weights, x, n, events)[1]
    for i in range(len(weights)):
        step = np.eye(len(weights))[i] * 1e-5
        high, low = (NN.loss_and_gradient(weights + s, x, n, events)[0] for s in (step, -step))
        assert abs((high - low) / 2e-5 - slope[i]) < 1e-7


def test_grid_search_does_not_run_a_job_for_each_step(spark, sf0001):
    w = tp.woe_frame(spark, sf0001)
    spark.sparkContext.setJobGroup("networks", "network settings")
    rows = tuning._network_search(w)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("networks")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(rows) == len(tuning.NETWORK_GRID["settings"]) and sum(r[3] for r in rows) == 1
    assert 0 < len(jobs) < 60
