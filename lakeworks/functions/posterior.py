"""Closed-form and quadrature helpers for per-group posteriors, applied to one group's statistics.

These run inside Arrow-batched pandas functions over a table with one row per group, after Spark
has reduced the raw rows to sufficient statistics (counts, sums, centred sums of squares). The cost
per group is a fixed number of numpy evaluations, whatever the group's size.
"""

from __future__ import annotations

import math

import numpy as np

_SQRT2 = math.sqrt(2.0)
_erfc = np.frompyfunc(math.erfc, 1, 1)


def _erfc_arr(x: np.ndarray) -> np.ndarray:
    return _erfc(x).astype(float)


def log_upper_tail(x: np.ndarray) -> np.ndarray:
    """log(1 − Φ(x)), also where the tail itself is below the smallest double."""
    x = np.asarray(x, dtype=float)
    out = np.empty_like(x)
    far = x > 20
    out[~far] = np.log(0.5 * _erfc_arr(x[~far] / _SQRT2))
    q = 1 / x[far] ** 2
    out[far] = -0.5 * x[far] ** 2 - np.log(x[far] * math.sqrt(2 * math.pi)) + np.log1p(-q + 3 * q ** 2 - 15 * q ** 3)
    return out


def truncated_normal(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """log mass, mean and variance of a standard normal cut to [a, b], accurate far out in either tail."""
    flip = a + b < 0
    lo, hi = np.where(flip, -b, a), np.where(flip, -a, b)
    tail = log_upper_tail(lo)
    mass = tail + np.log(-np.expm1(np.minimum(log_upper_tail(hi) - tail, -1e-300)))
    at = lambda z: np.exp(-0.5 * z * z - 0.5 * math.log(2 * math.pi) - mass)
    mean = at(lo) - at(hi)
    var = 1 + lo * at(lo) - hi * at(hi) - mean ** 2
    # Far out, the cut normal is an exponential of rate lo, and the difference above cancels.
    far = (lo > 200) & ((hi - lo) * lo > 50)
    x = np.where(far, lo, 1.0)
    mean, var = np.where(far, x + 1 / x - 2 / x ** 3, mean), np.where(far, 1 / x ** 2 - 6 / x ** 4, var)
    return mass, np.where(flip, -mean, mean), np.maximum(var, 0.0)


def _sigma_grid(n: int, ss: float, outside: float, sigma_scale: float) -> np.ndarray:
    broad = np.geomspace(sigma_scale * 1e-6, sigma_scale * 12, 4000)
    parts = [broad]
    if n >= 2 and ss + outside > 0:
        # A mean outside the allowed interval adds its squared distance to the spread around μ.
        s0 = math.sqrt(ss / (n - 1) + outside ** 2)
        w = s0 / math.sqrt(2.0 * (n - 1))
        fine = np.linspace(max(s0 - 25 * w, s0 * 1e-3), s0 + 25 * w, 6001)
        parts.append(fine)
    return np.unique(np.concatenate(parts))


def _sigma_density(n: int, mean: float, ss: float, mu_lo: float, mu_hi: float,
                   sigma_scale: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Values of σ with their posterior density (up to a factor), and the moments of the cut normal of μ given each."""
    sig = _sigma_grid(n, ss, max(mu_lo - mean, mean - mu_hi, 0.0), sigma_scale)
    s = sig / math.sqrt(n)
    mass, shift, spread = truncated_normal((mu_lo - mean) / s, (mu_hi - mean) / s)
    logw = -sig ** 2 / (2 * sigma_scale ** 2) - (n - 1) * np.log(sig) - ss / (2 * sig ** 2) + mass
    return sig, np.exp(logw - np.max(logw)), shift, spread


def normal_model_posterior(n: int, mean: float, ss: float, mu_lo: float, mu_hi: float,
                           sigma_scale: float) -> dict[str, float]:
    """Posterior moments of (μ, σ) for x ~ Normal(μ, σ), μ ~ Uniform[mu_lo, mu_hi], σ ~ HalfNormal(scale).

    μ is integrated out exactly (a truncated normal given σ); the remaining one-dimensional
    integral over σ uses the trapezoid rule on a grid that joins a wide log-spaced sweep of the
    prior with a dense sweep around the likelihood peak, so it stays accurate for any n.
    """
    sig, w, shift, spread = _sigma_density(n, mean, ss, mu_lo, mu_hi, sigma_scale)
    s = sig / math.sqrt(n)
    m1 = mean + s * shift
    norm = np.trapezoid(w, sig)

    def expect(v: np.ndarray) -> float:
        return float(np.trapezoid(w * v, sig) / norm)

    mu_mean = expect(m1)
    mu_var = expect(s ** 2 * spread) + expect((m1 - mu_mean) ** 2)
    sigma_mean, sigma_sq = expect(sig), expect(sig ** 2)
    return {
        "mu_mean": mu_mean, "mu_sd": math.sqrt(mu_var),
        "sigma_mean": sigma_mean, "sigma_sd": math.sqrt(max(sigma_sq - sigma_mean ** 2, 0.0)),
        "sigma_sq_mean": sigma_sq,
    }


def _mu_density(n: int, mean: float, ss: float, mu_lo: float, mu_hi: float, sigma_scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Values of μ with their posterior density (up to a factor).

    The values lie ever closer towards the peak. For each, σ is integrated out in log σ, where the integrand has one peak
    at a known place and falls off fast on both sides, so that a few hundred points give full accuracy.
    """
    peak = min(max(mean, mu_lo), mu_hi)
    steps = np.geomspace(1e-8, 1.0, 1500) * (mu_hi - mu_lo)
    mu = np.unique(np.clip(np.concatenate([peak - steps, peak + steps, [mu_lo, mu_hi]]), mu_lo, mu_hi))
    a = np.maximum(ss + n * (mu - mean) ** 2, 1e-18)[:, None]
    top = 2 * a / (n - 1 + np.sqrt((n - 1) ** 2 + 4 * a / sigma_scale ** 2))
    width = 12 / np.sqrt(2 * a / top + 2 * top / sigma_scale ** 2)
    centre, scale = np.log(top) / 2, np.log(a / n) / 2
    low = np.maximum(centre - width, np.minimum(scale, math.log(sigma_scale)) - 3)
    high = np.minimum(centre + width, np.maximum(scale, math.log(sigma_scale)) + 3)
    u = low + (high - low) * np.linspace(0, 1, 400)
    logp = -(n - 1) * u - a * np.exp(-2 * u) / 2 - np.exp(2 * u) / (2 * sigma_scale ** 2)
    most = logp.max(axis=1, keepdims=True)
    logd = most[:, 0] + np.log(np.trapezoid(np.exp(logp - most), u, axis=1))
    return mu, np.exp(logd - logd.max())


def shortest_interval(x: np.ndarray, density: np.ndarray, mass: float) -> tuple[float, float]:
    """Shortest interval that holds ``mass`` of a density with one peak, given at increasing ``x``.

    The density is equal at both ends, unless one of them is the first or last ``x``.
    """
    share = np.concatenate([[0.0], np.cumsum((density[1:] + density[:-1]) / 2 * np.diff(x))])
    share /= share[-1]
    k = int(np.argmax(density))
    low, high = 0.0, float(density[k])
    for _ in range(60):
        level = (low + high) / 2
        ends = np.interp(level, density[:k + 1], x[:k + 1]), np.interp(level, density[k:][::-1], x[k:][::-1])
        inside = np.diff(np.interp(ends, x, share))[0]
        low, high = (level, high) if inside > mass else (low, level)
    return float(ends[0]), float(ends[1])


def normal_model_intervals(n: int, mean: float, ss: float, mu_lo: float, mu_hi: float, sigma_scale: float,
                           mass: float) -> tuple[float | None, float | None, float | None, float | None]:
    """Shortest intervals of μ and of σ under the model of ``normal_model_posterior``: lower and upper bound of each.

    Two or more equal values within the range of μ have no posterior, as the density near σ = 0 has no finite integral;
    their bounds are None.
    """
    if n >= 2 and ss == 0 and mu_lo <= mean <= mu_hi:
        return None, None, None, None
    mu = shortest_interval(*_mu_density(n, mean, ss, mu_lo, mu_hi, sigma_scale), mass)
    sigma, density, _, _ = _sigma_density(n, mean, ss, mu_lo, mu_hi, sigma_scale)
    low, high = shortest_interval(sigma, density, mass)
    return *mu, 0.0 if low == sigma[0] else low, high


def beta_hdi(alpha: float, beta: float, mass: float = 0.94, points: int = 200001) -> tuple[float, float]:
    """Shortest interval of a Beta(α, β) (α, β ≥ 1) holding ``mass`` of the probability.

    The density is tabulated on a dense grid spanning the bulk of the distribution (± 14 standard
    deviations, clipped to [0, 1]); the interval is the upper level set of the density whose mass is
    ``mass``, found by bisection on the level with crossings interpolated between grid points.
    When α = 1 (or β = 1) the density is largest at 0 (or 1), so that end is the bound.
    """
    if alpha == 1 and beta == 1:
        return 0.0, mass  # uniform: every interval of width ``mass`` is shortest; take the one at 0
    m = alpha / (alpha + beta)
    sd = math.sqrt(alpha * beta / ((alpha + beta) ** 2 * (alpha + beta + 1)))
    lo_x, hi_x = max(0.0, m - 14 * sd), min(1.0, m + 14 * sd)
    x = np.linspace(lo_x, hi_x, points)
    logb = math.lgamma(alpha) + math.lgamma(beta) - math.lgamma(alpha + beta)
    with np.errstate(divide="ignore", invalid="ignore"):
        logp = (alpha - 1) * np.log(x) + (beta - 1) * np.log1p(-x) - logb
    logp = np.where(np.isnan(logp), -np.inf, logp)
    if alpha == 1:
        logp[x == 0] = (beta - 1) * 0 - logb
    if beta == 1:
        logp[x == 1] = (alpha - 1) * 0 - logb
    p = np.exp(logp - logp.max())
    cdf = np.concatenate([[0.0], np.cumsum((p[1:] + p[:-1]) / 2 * np.diff(x))])
    cdf /= cdf[-1]
    peak = int(np.argmax(p))

    # The density is unimodal: rising up to the peak and falling after it, so each crossing of a
    # level is a binary search on one monotone side.
    rising = p[:peak + 1]
    falling_rev = p[peak:][::-1]

    def bounds(level: float) -> tuple[float, float]:
        j = int(np.searchsorted(rising, level, side="left"))
        if j == 0:
            left = x[0]
        else:
            i = j - 1
            left = x[i] + (level - p[i]) / (p[i + 1] - p[i]) * (x[i + 1] - x[i])
        below = int(np.searchsorted(falling_rev, level, side="left"))
        if below == 0:
            right = x[-1]
        else:
            j = len(p) - below
            right = x[j - 1] + (p[j - 1] - level) / (p[j - 1] - p[j]) * (x[j] - x[j - 1])
        return float(left), float(right)

    def inside(level: float) -> float:
        lo, hi = bounds(level)
        return float(np.interp(hi, x, cdf) - np.interp(lo, x, cdf))

    lo_l, hi_l = 0.0, 1.0
    for _ in range(100):
        mid = (lo_l + hi_l) / 2
        if inside(mid) > mass:
            lo_l = mid
        else:
            hi_l = mid
    lo, hi = bounds((lo_l + hi_l) / 2)
    if alpha == 1:
        lo = 0.0
    if beta == 1:
        hi = 1.0
    return lo, hi
