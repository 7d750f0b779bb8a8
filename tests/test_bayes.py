"""Per-physician posteriors: SQL agreement for closed forms, brute-force integrals for the rest."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from lakeworks.functions.posterior import beta_hdi, normal_model_intervals, normal_model_posterior
from lakeworks.plans import bayes
from lakeworks.testing import compare, duckdb_connection


@pytest.mark.parametrize("name,sql", [
    ("physician_rate_posterior", bayes.PHYSICIAN_RATE_POSTERIOR_SQL),
    ("sequential_rate_posterior", bayes.SEQUENTIAL_RATE_POSTERIOR_SQL),
])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_rate_queries_match_sql(spark, request, name, sql, which):
    root = request.getfixturevalue(which)
    got = getattr(bayes, name)(spark, root).collect()
    want = duckdb_connection(root).execute(sql).fetchall()
    ok, diff = compare(got, want, digits=9)
    assert ok, diff


def _beta_mass(a: float, b: float, lo: float, hi: float, points: int = 2_000_001) -> float:
    x = np.linspace(lo, hi, points)
    with np.errstate(divide="ignore", invalid="ignore"):
        logp = (a - 1) * np.log(x) + (b - 1) * np.log1p(-x)
    logp -= math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    logp = np.where(np.isnan(logp), -np.inf, logp)
    return float(np.trapezoid(np.exp(logp), x))


def _beta_logpdf(a: float, b: float, x: float) -> float:
    return (a - 1) * math.log(x) + (b - 1) * math.log1p(-x)


@pytest.mark.parametrize("a,b", [(2, 2), (3, 9), (1, 12), (12, 1), (40, 160), (1, 1), (300, 5)])
def test_beta_hdi_holds_the_mass_with_equal_ends(a, b):
    lo, hi = beta_hdi(a, b, 0.94)
    assert _beta_mass(a, b, lo, hi) == pytest.approx(0.94, abs=2e-5)
    if a > 1 and b > 1:
        assert _beta_logpdf(a, b, lo) == pytest.approx(_beta_logpdf(a, b, hi), abs=2e-3)
    if a == 1 and b > 1:
        assert lo == 0.0
    if b == 1 and a > 1:
        assert hi == 1.0


def _brute_normal(x: np.ndarray, mu_lo=80.0, mu_hi=130.0, scale=40.0):
    """Posterior moments on a dense 2-D grid, independent of the library's semi-analytic route."""
    n, mean = len(x), x.mean()
    ss = float(((x - mean) ** 2).sum())
    mu = np.linspace(mu_lo, mu_hi, 4001)
    s_hat = math.sqrt(ss / max(n - 1, 1)) if ss > 0 else scale
    sig = np.linspace(max(1e-3, s_hat / 20), s_hat * 6 + scale * 6, 6001)
    M, S = np.meshgrid(mu, sig)
    logw = -S ** 2 / (2 * scale ** 2) - n * np.log(S) - (ss + n * (M - mean) ** 2) / (2 * S ** 2)
    w = np.exp(logw - logw.max())
    z = np.trapezoid(np.trapezoid(w, mu, axis=1), sig)

    def e(v):
        return float(np.trapezoid(np.trapezoid(w * v, mu, axis=1), sig) / z)

    mm, ms = e(M), e(S)
    return {"mu_mean": mm, "mu_sd": math.sqrt(e(M * M) - mm * mm),
            "sigma_mean": ms, "sigma_sd": math.sqrt(e(S * S) - ms * ms)}


@pytest.mark.parametrize("values", [
    [150.0],
    [95.0, 140.0],
    [60.0, 70.0, 200.0, 65.0, 180.0],
    list(np.random.default_rng(3).normal(110, 25, 60).round()),
])
def test_normal_posterior_matches_brute_force(values):
    x = np.asarray(values, dtype=float)
    ss = float(((x - x.mean()) ** 2).sum())
    got = normal_model_posterior(len(x), float(x.mean()), ss, 80.0, 130.0, 40.0)
    want = _brute_normal(x)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=2e-4), k


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    """Patients and physicians built here; includes a repeated id, a lone patient and an unmatched one."""
    root = tmp_path_factory.mktemp("bayes")
    cols = ["PatientID", "Pregnancies", "PlasmaGlucose", "DiastolicBloodPressure", "TricepsThickness",
            "SerumInsulin", "BMI", "DiabetesPedigree", "Age", "Diabetic"]
    rows = [
        (1, 0, 150, 70, 20, 30, 30.0, 0.5, 40, 1),
        (2, 1, 90, 60, 10, 20, 25.0, 0.2, 30, 0),
        (2, 3, 120, 80, 15, 25, 27.5, 0.3, 33, 1),
        (3, 2, 100, 65, 12, 22, 22.0, 0.1, 25, 0),
        (4, 5, 180, 90, 30, 40, 35.0, 0.9, 50, 1),
        (5, 0, 85, 55, 8, 18, 21.0, 0.1, 21, 0),
    ]
    pd.DataFrame(rows, columns=cols).astype({"BMI": float, "DiabetesPedigree": float}).to_parquet(
        root / "patients.parquet")
    pd.DataFrame({"PatientID": [1, 2, 2, 3, 4, 9], "Physician": ["a", "a", "a", "b", "c", "d"]}).to_parquet(
        root / "doctors.parquet")
    return str(root)


def test_predictive_check_by_hand(spark, tiny):
    got = {r.Physician: r for r in bayes.glucose_predictive_check(spark, tiny).collect()}
    assert set(got) == {"a", "b", "c"}
    # physician a: patient 1 once, patient 2's two rows twice each (two doctor rows) -> 5 pairs
    xa = np.array([150.0, 90.0, 120.0, 90.0, 120.0])
    post = _brute_normal(xa)
    var = post["sigma_sd"] ** 2 + post["sigma_mean"] ** 2 + post["mu_sd"] ** 2
    assert got["a"].pred_mean == pytest.approx(post["mu_mean"], rel=2e-4)
    assert got["a"].pred_var == pytest.approx(var, rel=5e-4)
    inside = np.abs(xa - got["a"].pred_mean) <= bayes.Z94 * math.sqrt(got["a"].pred_var)
    assert got["a"].coverage == pytest.approx(inside.mean())


def test_interval_and_rate_on_tiny(spark, tiny):
    rates = {r.Physician: r for r in bayes.physician_rate_posterior(spark, tiny).collect()}
    assert (rates["a"].n, rates["a"].s) == (5, 3)
    hdi = {r.Physician: (r.lo, r.hi) for r in bayes.rate_highest_density_interval(spark, tiny).collect()}
    assert hdi["b"][0] == 0.0 and hdi["c"][1] == 1.0
    assert hdi["a"] == pytest.approx(beta_hdi(4.0, 3.0))
    seq = bayes.sequential_rate_posterior(spark, tiny).where("Physician = 'a'").orderBy("k").collect()
    assert [r.k for r in seq] == [1, 2, 3, 4, 5]
    assert [r.successes for r in seq] == [1, 1, 1, 2, 3]
    assert seq[-1].mean == pytest.approx(4 / 7)


def _brute_intervals(x: np.ndarray, mass=0.94, scale=40.0):
    """Densest cells of a grid over (μ, σ), summed over the other axis, until they hold ``mass``."""
    mu, sig = np.linspace(80, 130, 4001), np.geomspace(1e-3, 500, 5001)
    m, s = np.meshgrid(mu, sig)
    logp = -s ** 2 / (2 * scale ** 2) - len(x) * np.log(s) - (((x - x.mean()) ** 2).sum() + len(x) * (m - x.mean()) ** 2) / (2 * s ** 2)
    p = np.exp(logp - logp.max())
    out = []
    for at, density in ((mu, np.trapezoid(p, sig, axis=0)), (sig, np.trapezoid(p, mu, axis=1))):
        weight = density * np.gradient(at)
        order = np.argsort(-density)
        inside = at[order[:np.searchsorted(np.cumsum(weight[order]), mass * weight.sum()) + 1]]
        out += [inside.min(), inside.max()]
    return out


@pytest.mark.parametrize("values", [
    [150.0], [100.0], [95.0, 140.0], [60.0, 60.0], [60.0, 70.0, 200.0, 65.0, 180.0],
    list(np.random.default_rng(3).normal(110, 25, 60).round()), list(np.random.default_rng(4).normal(150, 9, 300).round()),
])
def test_normal_intervals_match_brute_force(values):
    x = np.asarray(values)
    got = normal_model_intervals(len(x), float(x.mean()), float(((x - x.mean()) ** 2).sum()), 80.0, 130.0, 40.0, 0.94)
    assert got == pytest.approx(_brute_intervals(x), rel=4e-3, abs=2e-3)


def test_intervals_per_physician(spark, tiny, odd):
    got = {r.Physician: tuple(r)[1:] for r in bayes.glucose_posterior_intervals(spark, tiny).collect()}
    assert {k: v[0] for k, v in got.items()} == {"a": 5, "b": 1, "c": 1}
    assert got["a"][1:] == pytest.approx(_brute_intervals(np.array([150.0, 90.0, 120.0, 90.0, 120.0])), rel=4e-3)
    assert normal_model_intervals(3, 100.0, 0.0, 80.0, 130.0, 40.0, 0.94) == (None,) * 4
    for r in bayes.glucose_posterior_intervals(spark, odd).where("mu_lo IS NOT NULL").collect():
        assert 80 <= r.mu_lo < r.mu_hi <= 130 and 0 <= r.sigma_lo < r.sigma_hi
