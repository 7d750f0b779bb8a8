"""Least squares and principal components against NumPy on the same complete rows."""

from __future__ import annotations

import numpy as np
import pytest

from lakeworks.operators import linalg
from lakeworks.plans import patients


@pytest.fixture(scope="module")
def rows(spark, sf):
    return patients.read_patients(spark, sf).toPandas()


def test_linear_regression_matches_numpy(spark, sf, rows):
    cols = [*patients.REGRESSION_INPUTS, "BMI"]
    d = rows[cols].dropna().astype(float)
    x = np.column_stack([np.ones(len(d)), d[patients.REGRESSION_INPUTS].to_numpy()])
    beta = np.linalg.lstsq(x, d["BMI"].to_numpy(), rcond=None)[0]
    got = {r.term: r.weight for r in patients.linear_regression_fit(spark, sf).collect()}
    want = dict(zip(["intercept", *patients.REGRESSION_INPUTS], beta))
    for k, v in want.items():
        assert np.isclose(got[k], v, rtol=1e-7, atol=1e-9)


def test_moments_and_components_match_numpy(spark, sf, rows):
    d = rows[patients.MEASURES].dropna().astype(float).to_numpy()
    df = linalg.complete_rows(patients.read_patients(spark, sf), patients.MEASURES)
    m = linalg.moments(df, patients.MEASURES)
    assert m.n == len(d)
    assert np.allclose(m.mean, d.mean(axis=0), rtol=1e-12)
    assert np.allclose(m.cov, np.cov(d, rowvar=False), rtol=1e-9)
    pc = linalg.principal_components(df, patients.MEASURES)
    assert np.allclose(np.sort(pc.eigenvalues)[::-1], np.sort(np.linalg.eigvalsh(np.cov(d, rowvar=False)))[::-1],
                       rtol=1e-9)


def test_moments_of_shifted_values_stay_accurate(spark):
    # Large offsets with a small spread: centring first keeps the variance exact.
    vals = [(1e9 + v, 2e9 - v) for v in (0.5, 1.5, 2.5, 3.5)]
    df = spark.createDataFrame(vals, "a double, b double")
    m = linalg.moments(df, ["a", "b"])
    assert np.allclose(m.cov, [[5 / 3, -5 / 3], [-5 / 3, 5 / 3]], rtol=1e-9)
