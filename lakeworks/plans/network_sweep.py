"""Networks of different depth, width and learning rate, trained side by side on one split.

All settings share every pass over the data: a step sends the weights of all networks, each task adds up the gradients
and losses of its rows for all of them, and Spark sums these over the tasks. Test rows only take part in the last pass. So a sweep takes as many Spark jobs as
one network has steps, and the rows are prepared and cached once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import product

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import training
from lakeworks.plans.models import SEED, _forward_backward, init_relu_network, with_split
from lakeworks.plans.patients import feature_vectors, read_patients

DEPTHS, WIDTHS, RATES = (1, 2), (12, 100), (0.001, 0.01)
STEPS = 150
#: What each task reports of a network before its gradient: rows and summed loss of each side, test rows of class 1 that
#: were found, and the number of test rows that are of class 1 plus those predicted to be.
FIGURES = ["train_rows", "train_loss", "test_rows", "test_loss", "hits", "positives"]
SWEEP_SCHEMA = ("depth int, width int, rate double, n_parameters bigint, loss_start double, loss_end double, "
                "test_loss double, test_f1 double")


@dataclass
class Fit:
    """One network and the state of its optimiser (Adam)."""

    depth: int
    width: int
    rate: float
    params: list[np.ndarray]
    steps: int = 0
    moments: list = field(default_factory=lambda: [0.0, 0.0])

    def size(self) -> int:
        return sum(p.size for p in self.params)

    def move(self, gradient: np.ndarray) -> None:
        self.steps += 1
        first, second = self.moments
        self.moments = [0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2]
        mean, spread = self.moments[0] / (1 - 0.9**self.steps), self.moments[1] / (1 - 0.999**self.steps)
        parts = np.split(self.rate * mean / (np.sqrt(spread) + 1e-8), np.cumsum([p.size for p in self.params])[:-1])
        self.params = [p - part.reshape(p.shape) for p, part in zip(self.params, parts)]


def _figures(params: list[np.ndarray], x: np.ndarray, y: np.ndarray, test: bool) -> np.ndarray:
    """The figures of some rows of one side, and the gradient if they are train rows."""
    loss, gradient = _forward_backward(params, x, y, not test)
    if not test:
        return np.concatenate([[len(x), loss, 0, 0, 0, 0], *(g.ravel() for g in gradient)])
    h = x
    for i in range(0, len(params), 2):
        h = (np.maximum(h, 0.0) if i else h) @ params[i] + params[i + 1]
    positive = h[:, 0] > 0
    figures = [0, 0, len(x), loss, (positive & (y == 1)).sum(), positive.sum() + y.sum(dtype=np.float64)]
    return np.concatenate([figures, np.zeros(sum(p.size for p in params))])


def _pass(blocks: RDD, fits: Sequence[Fit], precision: type, tested: bool) -> list[np.ndarray]:
    """One pass over the data: for each network its figures and the gradient of all train rows."""
    networks = [[p.astype(precision) for p in fit.params] for fit in fits]
    sizes = [len(FIGURES) + fit.size() for fit in fits]

    def figures(x: np.ndarray, y: np.ndarray, test: bool) -> np.ndarray | None:
        return np.concatenate([_figures(params, x, y, test) for params in networks]) if tested or not test else None

    return np.split(np.zeros(sum(sizes)) + training.total(blocks, figures), np.cumsum(sizes)[:-1])


def sweep_networks(data: DataFrame, settings: Sequence[tuple[int, int, float]], steps: int = STEPS, seed: int = SEED,
                   precision: type = np.float64) -> DataFrame:
    """Trains a ReLU network for each (depth, width, rate) by full steps over the train rows, and scores it on the test rows.

    Takes ``features`` (array<double>), ``label`` (0 or 1) and ``split`` (train or test). Without rows there are no results.
    Tasks compute batches of rows in ``precision``; sums over batches and the weights are always 64-bit.
    """
    spark = data.sparkSession
    first = data.select(F.size("features")).first()
    if first is None:
        return spark.createDataFrame([], SWEEP_SCHEMA)
    fits = [Fit(depth, width, rate, init_relu_network([first[0], *[width] * depth, 1], seed)) for depth, width, rate in settings]
    blocks = training.packed_rows(data, precision)
    try:
        found = start = _pass(blocks, fits, precision, tested=not steps)
        for step in range(1, steps + 1):
            for fit, figures in zip(fits, found):
                fit.move(figures[len(FIGURES):] / max(figures[0], 1.0))
            found = _pass(blocks, fits, precision, tested=step == steps)
    finally:
        blocks.unpersist()
    out = []
    for fit, before, figures in zip(fits, start, found):
        train_rows, loss, test_rows, test_loss, hits, positives = figures[:len(FIGURES)].tolist()
        out.append((fit.depth, fit.width, fit.rate, fit.size(), float(before[1]) / max(train_rows, 1), loss / max(train_rows, 1),
                    test_loss / max(test_rows, 1), 2 * hits / positives if positives else None))
    return spark.createDataFrame(out, SWEEP_SCHEMA)


def network_settings_sweep(spark: SparkSession, root: str, steps: int = STEPS) -> DataFrame:
    """Compares all settings on the patients' prepared features."""
    data = with_split(feature_vectors(read_patients(spark, root)))
    return sweep_networks(data, list(product(DEPTHS, WIDTHS, RATES)), steps, precision=np.float32)
