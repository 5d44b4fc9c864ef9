"""Hard negatives against a direct search over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from riskcards.llm import hard_negatives as hn

ROWS = "vec_id long, label int, embedding array<double>, score string"


def direct(rows, anchors, k=5):
    """All pairs, in whole numbers of any size."""
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows}
    out = set()
    for a in anchors:
        label, v = whole[a]
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in whole.items() if i != a)
        for p, positive, _ in [s for s in scores if s[2] == label][:k]:
            fit = [(n, i) for n, i, other in scores if other != label and 80 * -p <= 100 * -n <= 100 * -p]
            out |= {(a, positive, r, i, -p, -n) for r, (n, i) in enumerate(fit[:k], 1)}
    return out


@pytest.mark.parametrize("scale", [0.2, 40.0, 300_000.0])
def test_products_are_exact(scale):
    rng = np.random.default_rng(5)
    a, v = (np.floor(rng.standard_normal((n, 30)) * 256 * scale).astype(np.int64) for n in (7, 23))
    got = np.concatenate([scores for _, scores in hn.inner_products(a, v)])
    assert (got == (a.astype(object) @ v.T.astype(object))).all()


def test_same_rows_as_direct_search(spark, monkeypatch):
    monkeypatch.setattr(hn, "LEAST_BLOCK", 100)
    monkeypatch.setattr(hn, "BLOCK", 250)
    monkeypatch.setattr(hn, "CELLS", 900)
    rng = np.random.default_rng(2)
    data = rng.standard_normal((700, 12)) * 0.3
    data[200:260] = data[3]  # one vector many times, under several labels
    data[300:320] = 0
    rows = [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(data)]
    odd = [(9000, None, [1.0] * 12), (9001, 1, None), (9002, 1, [None] + [1.0] * 11), (9003, 1, [math.nan] * 12), (9004, 1, [-math.inf] * 12), (9005, 1, [1.0]), (None, 1, [1.0] * 12), (5, 9, [2.0] * 12), rows[3]]
    df = spark.createDataFrame([(*r, "") for r in rows + odd], ROWS).repartition(5)
    got = hn.hard_negatives(df, "vec_id % 20 = 0 OR vec_id IN (3, 9001)")
    want = direct(rows, [i for i in range(700) if i % 20 == 0 or i == 3])
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 300


def test_few_or_no_rows(spark):
    one = spark.createDataFrame([(0, 1, [0.5, 0.5], ""), (1, 1, [0.4, 0.5], "")], ROWS)
    assert hn.hard_negatives(one, "vec_id = 0").count() == 0
    assert hn.hard_negatives(one.where("vec_id < 0"), "vec_id = 0").count() == 0
    two = one.union(spark.createDataFrame([(2, 2, [0.4, 0.45], "")], ROWS))
    assert [r.negative_id for r in hn.hard_negatives(two, "vec_id = 0").collect()] == [2]
