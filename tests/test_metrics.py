"""Evaluation operators against brute-force Python on rows built here (ties, nulls, one class)."""

from __future__ import annotations

import math
import random

import pytest

from lakeworks.operators import metrics


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(11)
    rows = [(round(rng.random(), 3), int(rng.random() < 0.4)) for _ in range(3000)]
    rows += [(0.5, 1), (0.5, 0), (None, 1), (1.0, 0), (0.0, 1)]
    return rows, spark.createDataFrame(rows, "score double, label bigint").repartition(7)


def test_roc_points_match_brute_force(spark, scored):
    rows, df = scored
    valid = [(s, y) for s, y in rows if s is not None]
    P = sum(y == 1 for _, y in valid)
    N = len(valid) - P
    want = {}
    for t in {s for s, _ in valid}:
        tp = sum(1 for s, y in valid if s >= t and y == 1)
        fp = sum(1 for s, y in valid if s >= t and y != 1)
        want[t] = (tp, fp, tp / P, fp / N)
    got = {r.threshold: (r.tp, r.fp, r.tpr, r.fpr) for r in metrics.roc_points(df).collect()}
    assert got.keys() == want.keys()
    for t, w in want.items():
        assert got[t][:2] == w[:2]
        assert got[t][2] == pytest.approx(w[2]) and got[t][3] == pytest.approx(w[3])


def test_confusion_scores_and_losses(spark, scored):
    rows, df = scored
    valid = [(s, y) for s, y in rows if s is not None]
    c = metrics.confusion_counts(df.where("score IS NOT NULL")).first()
    tp = sum(1 for s, y in valid if s > 0.5 and y == 1)
    fp = sum(1 for s, y in valid if s > 0.5 and y != 1)
    fn = sum(1 for s, y in valid if s <= 0.5 and y == 1)
    assert (c.tp, c.fp, c.fn, c.tn) == (tp, fp, fn, len(valid) - tp - fp - fn)
    m = metrics.threshold_scores(metrics.confusion_counts(df.where("score IS NOT NULL"))).first()
    assert m.f1 == pytest.approx(2 * tp / (2 * tp + fp + fn))
    loss = metrics.probability_losses(df.where("score IS NOT NULL")).first()
    q = [min(max(s, 1e-7), 1 - 1e-7) for s, _ in valid]
    bce = -sum(y * math.log(qq) + (1 - y) * math.log(1 - qq) for qq, (_, y) in zip(q, valid)) / len(valid)
    assert loss.bce == pytest.approx(bce)
    assert loss.mse == pytest.approx(sum((s - y) ** 2 for s, y in valid) / len(valid))


def test_single_class_gives_null_rates(spark):
    df = spark.createDataFrame([(0.2, 1), (0.9, 1)], "score double, label bigint")
    got = sorted(metrics.roc_points(df).collect())
    assert [r.fpr for r in got] == [None, None]
    m = metrics.threshold_scores(metrics.confusion_counts(df)).first()
    assert m.precision == 1.0 and m.recall == 0.5


def test_mesh_and_decision_boundary(spark):
    from lakeworks.operators.relational import mesh_grid
    from lakeworks.plans.scoring import decision_grid

    mesh = mesh_grid(spark, {"x": (0.0, 1.0, 3), "y": (10.0, 20.0, 5)}, partitions=4).collect()
    assert len(mesh) == 15 and len({(r.x, r.y) for r in mesh}) == 15
    assert {r.x for r in mesh} == {0.0, 0.5, 1.0} and {r.y for r in mesh} == {10.0, 12.5, 15.0, 17.5, 20.0}
    # f = x + y/10 − 2.2 changes sign at y = 22 − 10x: outside the mesh on the line x = 0.
    _, cross = decision_grid(spark, (1.0, 0.1), -2.2, ("x", 0.0, 1.0, 3), ("y", 10.0, 20.0, 41))
    got = {r.x: r.y_boundary for r in cross.collect()}
    assert set(got) == {0.5, 1.0}
    assert abs(got[0.5] - 17.0) < 1e-9 and abs(got[1.0] - 12.0) < 1e-9
