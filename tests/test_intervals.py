"""Shortest intervals and principal components of vectors, compared with direct computation."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest

from lakeworks.operators.intervals import shortest_intervals
from lakeworks.operators.linalg import vector_moments
from lakeworks.plans.arrivals import arrivals, port_main_season
from lakeworks.plans.embeddings import embedding_components


def shortest(weights: dict, share: float) -> tuple:
    """All pairs of values are tried."""
    values, total = sorted(weights), sum(weights.values())
    found = []
    for i, a in enumerate(values):
        inside = 0
        for b in values[i:]:
            inside += weights[b]
            if inside >= share * total:
                found.append((b - a, -inside, a, b))
    length, inside, a, b = min(found)
    return a, b, -inside, total


@pytest.mark.parametrize("share", [0.5, 0.25, 1.0])
def test_shortest_intervals_of_weighted_samples(spark, share):
    """Made-up samples; group 0 holds a third of the rows, and weights are whole so that sums are exact."""
    draw = random.Random(2)
    rows = [(0 if draw.random() < 0.33 else draw.randint(1, 40), draw.randint(-30, 30), draw.randint(1, 4)) for _ in range(3000)]
    odd = [(1, None, 5), (1, 3, None), (1, 100, 0), (None, 4, 1), (99, None, 1)]
    groups: dict = {}
    for g, v, w in [*rows, (None, 4, 1)]:
        groups.setdefault(g, Counter())[v] += w
    found = shortest_intervals(spark.createDataFrame(rows + odd, "g int, v int, w int"), ["g"], "v", "w", share).collect()
    assert {r.g: tuple(r)[1:] for r in found} == {g: shortest(w, share) for g, w in groups.items()}


def test_main_season_of_every_port(spark, odd):
    days: dict = {}
    for port, day in arrivals(spark, odd).select("i94port", "arrdate").collect():
        if day:
            days.setdefault(port, Counter())[day.toordinal()] += 1
    found = port_main_season(spark, odd).collect()
    assert len(found) == len(days)
    for row in found:
        first, last, inside, total = shortest(days[row.i94port], 0.5)
        assert tuple(row)[1:] == (dt.date.fromordinal(first), dt.date.fromordinal(last), last - first + 1, inside, total)


def test_components_of_embeddings(spark, odd, sf):
    for root in (odd, sf):
        vectors = [r.embedding for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
        sound = np.array([v for v in vectors if v and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)], dtype=np.float64)
        cov = np.cov(sound.T)
        found = embedding_components(spark, root).orderBy("component").collect()
        loadings = np.array([r.loadings for r in found])
        variance = np.array([r.explained_variance for r in found])
        assert np.allclose(variance, np.linalg.eigvalsh(cov)[::-1], rtol=1e-9, atol=1e-12)
        assert np.allclose(loadings @ cov @ loadings.T, np.diag(variance), atol=1e-10) and np.allclose(loadings @ loadings.T, np.eye(64))
        assert all(row[np.abs(row).argmax()] > 0 for row in loadings)
        assert np.isclose(found[-1].cumulative, 1) and np.isclose(sum(r.ratio for r in found), 1)


def test_moments_of_wide_vectors(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(1000, 1, (300, 150)) @ draw.normal(0, 1, (150, 150))
    rows = [(row,) for row in x.tolist()] + [(None,), ([1.0],), ([float("nan")] * 150,)]
    found = vector_moments(spark.createDataFrame(rows, "v array<double>").repartition(5), "v", 150)
    assert found.n == 300 and np.allclose(found.mean, x.mean(axis=0)) and np.allclose(found.cov, np.cov(x.T), atol=1e-6)
    none = vector_moments(spark.createDataFrame([], "v array<double>"), "v", 3)
    assert none.n == 0 and not none.cov.any()
