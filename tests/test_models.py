"""Trained classifiers: the laws of their reports, and the fitted pieces behave as specified."""

from __future__ import annotations

import math
import warnings

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from lakeworks.operators import features
from lakeworks.plans import models
from lakeworks.plans.patients import PATIENTS_SCHEMA


@pytest.fixture(scope="module")
def logistic(spark, sf):
    return {r.split: r for r in models.diabetes_logistic_model(spark, sf).collect()}


def test_logistic_report_laws(logistic):
    assert set(logistic) == {"train", "test"}
    for r in logistic.values():
        assert r.tn + r.fp + r.fn + r.tp == r.n
        assert math.isclose(r.accuracy, (r.tp + r.tn) / r.n)
        assert math.isclose(r.f1, 2 * r.tp / (2 * r.tp + r.fp + r.fn))


def test_logistic_inputs_fit_on_train_only(spark, sf):
    data = models.logistic_inputs(spark, sf).withColumn("label", F.col("Diabetic").cast("double"))
    train = data.where(F.col("split") == "train")
    lo = train.agg(*[F.min(f"{c}_s") for c in models.MEASURES]).first()
    hi = train.agg(*[F.max(f"{c}_s") for c in models.MEASURES]).first()
    assert all(v == 0.0 for v in lo) and all(v == 1.0 for v in hi)
    model = models.logistic_pipeline().fit(train)
    n_phys = train.where(F.col("Physician").isNotNull()).select("Physician").distinct().count()
    x = model.transform(data).select("features").first()[0]
    assert x.size == 8 + n_phys
    # A physician absent from the train split encodes as all zeros.
    odd = data.limit(1).withColumn("Physician", F.lit("nobody seen in training"))
    v = model.transform(odd).select("features").first()[0].toArray()
    assert np.all(v[8:] == 0)


def test_svm_and_mlp_report_laws(spark, sf):
    svm = models.diabetes_linear_svm(spark, sf).collect()
    mlp = models.diabetes_mlp_model(spark, sf).collect()
    for rows in (svm, mlp):
        assert sorted(r.split for r in rows) == ["test", "train"]
        for r in rows:
            assert 0 <= r.accuracy <= 1 and r.n > 0
    for r in svm:
        assert 0 <= r.on_margin <= r.n


@pytest.mark.parametrize("train", [models.diabetes_logistic_model, models.diabetes_linear_svm,
                                   lambda spark, root: models.diabetes_model_sweep(spark, root, degrees=[1])])
def test_models_score_after_something_was_observed(spark, tmp_path, train):
    # Measurements and names are made up for this test.
    rng = np.random.default_rng(1)
    rows = [(i, *(int(v) for v in rng.integers(20, 90, 5)), float(rng.normal(30, 5)), float(rng.random()), int(rng.integers(21, 70)),
             int(rng.random() < 0.4)) for i in range(200)]
    spark.createDataFrame(rows, PATIENTS_SCHEMA).write.parquet(f"{tmp_path}/patients.parquet")
    spark.createDataFrame([(i, f"Doctor {i % 3}") for i in range(200)], "PatientID bigint, Physician string").write.parquet(f"{tmp_path}/doctors.parquet")
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3 and train(spark, str(tmp_path)).count() > 0


def test_sweep_sizes_and_losses(spark, sf):
    rows = sorted(models.diabetes_model_sweep(spark, sf).collect())
    assert [r.degree for r in rows] == [1, 2, 3, 4, 5]
    assert [r.n_features for r in rows] == [8, 44, 164, 494, 1286]
    assert all(r.train_loss > 0 and math.isfinite(r.train_loss) for r in rows)
    # More terms never fit the train rows worse by much (nested models, same optimiser).
    assert rows[-1].train_loss <= rows[0].train_loss + 1e-6


def test_fits_of_many_terms_reach_their_tolerance(spark, sf):
    with warnings.catch_warnings():
        warnings.simplefilter("error")
        row = models.diabetes_model_sweep(spark, sf, degrees=[3]).first()
    assert row.degree == 3 and row.n_features == 164


def test_polynomial_is_the_sum_of_its_terms():
    rng = np.random.default_rng(4)
    x, y = rng.random((6, 3)), np.array([0.0, 1, 1, 0, 1, 0])
    for degree in range(1, 6):
        terms = np.array([[np.prod(row[list(t)]) for row in x] for t in [(), *features.monomial_indices(3, degree)]])
        weights = rng.normal(size=len(terms))
        fit = models.Polynomial(3, degree, weights)
        assert np.allclose(features.monomials(x, degree), terms) and np.allclose(fit.values(x), weights @ terms)
        gradient = fit.logistic_sums(x, y)[1:][fit.places]
        assert np.allclose(gradient, terms @ (1 / (1 + np.exp(-weights @ terms)) - y))


def test_relu_network_history(spark, sf):
    rows = sorted(models.diabetes_relu_network(spark, sf).collect())
    assert [r.step for r in rows] == list(range(1, 31))
    assert all(0 < r.train_loss < math.inf and 0 < r.valid_loss < math.inf for r in rows)
    assert rows[-1].train_loss < rows[0].train_loss


def test_relu_network_in_32_bits_follows_64_bits(spark):
    rng = np.random.default_rng(2)
    rows = [("test" if i % 4 == 0 else "train", rng.random(3).tolist(), int(rng.random() < 0.5)) for i in range(120)]
    data = spark.createDataFrame(rows, "split string, features array<double>, label int")
    short, full = (models.train_relu_network(data, [6, 6], 5, precision=p) for p in (np.float32, np.float64))
    assert short != full and np.allclose(short, full, rtol=1e-5)


def test_relu_gradient_matches_finite_differences():
    rng = np.random.default_rng(3)
    params = models.init_relu_network([4, 5, 3, 1], seed=5)
    x = rng.normal(size=(7, 4))
    y = (rng.random(7) > 0.5).astype(float)
    _, grads = models._forward_backward(params, x, y, True)
    h = 1e-6
    for i, p in enumerate(params):
        idx = tuple(0 for _ in p.shape)
        p[idx] += h
        up, _ = models._forward_backward(params, x, y, False)
        p[idx] -= 2 * h
        down, _ = models._forward_backward(params, x, y, False)
        p[idx] += h
        assert math.isclose(grads[i][idx], (up - down) / (2 * h), rel_tol=1e-4, abs_tol=1e-7)


def test_sigmoid_gradient_matches_finite_differences():
    rng = np.random.default_rng(6)
    layers, x, y = [3, 5, 4, 2], rng.normal(size=(9, 3)), (rng.random(9) > 0.5).astype(float)
    weights = rng.normal(size=4 * 5 + 6 * 4 + 5 * 2)
    sums = models.sigmoid_sums(models.sigmoid_layers(weights, layers), x, y)
    assert sums[0] == 9 and len(sums) == len(weights) + 2
    for i in range(len(weights)):
        move = 1e-6 * (np.arange(len(weights)) == i)
        up, down = (models.sigmoid_sums(models.sigmoid_layers(w, layers), x, y)[1] for w in (weights + move, weights - move))
        assert math.isclose(sums[2 + i], (up - down) / 2e-6, rel_tol=1e-4, abs_tol=1e-6)


def test_sigmoid_network_learns_what_no_line_divides(spark):
    """Class 1 lies in two opposite corners; test rows have the opposite labels and must not be learned from."""
    rng = np.random.default_rng(7)
    rows = [(side, x.tolist(), int((x[0] > 0) == (x[1] > 0)) ^ (side == "test")) for side in ("train", "test") for x in rng.uniform(-2, 2, (300, 2))]
    data = spark.createDataFrame(rows, "split string, features array<double>, label int")
    weights, steps = models.fit_sigmoid_network(data, [2, 8, 8, 2], np.float32)
    margin, _ = models.sigmoid_margins(models.sigmoid_layers(weights, [2, 8, 8, 2]), np.array([x for _, x, _ in rows[:300]]))
    assert steps > 0 and np.mean((margin > 0) == [label for _, _, label in rows[:300]]) > 0.95


def test_svm_boundary_is_near_the_optimum(spark, sf):
    rows = models.read_patients(spark, sf).where("BMI IS NOT NULL").select("PlasmaGlucose", "BMI", "Diabetic").toPandas().to_numpy(float)
    x, y = rows[:, :2], np.where(rows[:, 2] == 1, 1.0, -1.0)
    low, span = x.min(axis=0), np.ptp(x, axis=0)
    z = np.column_stack([(x - low) / span, np.ones(len(x))])
    # Averaged subgradient steps on the same objective, as an independent solution.
    w, best, least = np.zeros(3), None, math.inf
    for k in range(60_000):
        margin = y * (z @ w)
        loss = np.maximum(0, 1 - margin).sum() + w[:2] @ w[:2] / 2
        if loss < least:
            best, least = w.copy(), loss
        w = w - 3 / (k + 30) ** 0.75 * ((w * [1, 1, 0]) - (y * (margin < 1)) @ z) / len(x) ** 0.5 / 10
    got = sorted(models.svm_decision_boundary(spark, sf).collect())
    assert [r.line for r in got] == list(range(int(round(5 * span[0])) + 1))
    top = low[1] + span[1]
    for r in got:
        edge = low[1] + span[1] * -(best[2] + best[0] * (r.glucose - low[0]) / span[0]) / best[1]
        assert abs((r.bmi if r.bmi is not None else top) - min(max(edge, low[1]), top)) < 2.0
