"""Second-moment statistics and the models built on them: least squares, covariance and PCA.

The data is reduced in one distributed aggregate to a d × d matrix of co-moments (``covar_samp``
uses a numerically stable, mergeable update, so partial aggregates combine exactly across tasks).
Only that bounded matrix reaches the driver, where a d × d solve or eigen-decomposition is
trivial. Everything row-wise afterwards (scores, residuals, reconstructions) is a ``select`` of
native expressions with the fitted numbers as literals, so it stays in whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    names: tuple[str, ...]
    n: int
    mean: np.ndarray
    cov: np.ndarray


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every one of ``cols`` is non-null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def _centred_products(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: ``n``, means ``m{i}`` and centred co-moment sums ``s{i}_{j}`` (i ≤ j).

    Two plain aggregate passes (means, then sums of centred products against the broadcast
    means) instead of ``covar_samp``: simple sums keep the aggregation inside generated code and
    centring first keeps the sums accurate when values are large relative to their spread.
    """
    x = [F.col(c).cast("double") for c in cols]
    means = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(v).alias(f"m{i}") for i, v in enumerate(x)])
    j = df.select(*[v.alias(f"__x{i}") for i, v in enumerate(x)]).crossJoin(F.broadcast(means))
    d = [F.col(f"__x{i}") - F.col(f"m{i}") for i in range(len(cols))]
    sums = [F.sum(d[a] * d[b]).alias(f"s{a}_{b}") for a in range(len(cols)) for b in range(a, len(cols))]
    return j.groupBy("n", *[f"m{i}" for i in range(len(cols))]).agg(*sums)


def moments(df: DataFrame, cols: Sequence[str]) -> Moments:
    """Count, means and sample covariance (divisor n − 1) of ``cols``."""
    d = len(cols)
    row = _centred_products(df, cols).first()
    if row is None:
        return Moments(tuple(cols), 0, np.zeros(d), np.zeros((d, d)))
    n = int(row["n"])
    mean = np.array([row[f"m{i}"] or 0.0 for i in range(d)], dtype=float)
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = (row[f"s{i}_{j}"] or 0.0) / (n - 1) if n > 1 else 0.0
    return Moments(tuple(cols), n, mean, cov)


def _row_blocks(matrix: np.ndarray) -> pa.RecordBatch:
    """A matrix as (row, column, value), without its zeros."""
    i, j = np.nonzero(matrix)
    return pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(matrix[i, j])], names=["i", "j", "x"])


def _summed(vectors: DataFrame, partial: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum over all vectors of a matrix that ``partial`` computes for a block of them.

    Each task adds up its blocks in place and sends one matrix. Spark adds the matrices of all tasks cell by cell, so
    only the final one reaches the driver.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                total += partial(batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(batch.num_rows, -1))
        yield _row_blocks(total)

    out = np.zeros(shape)
    for i, j, x in vectors.mapInArrow(add, "i long, j long, x double").groupBy("i", "j").agg(F.sum("x")).collect():
        out[i, j] = x
    return out


def vector_moments(df: DataFrame, col: str, size: int) -> Moments:
    """Count, means and sample covariance of an array column, over the vectors of exactly ``size`` finite numbers.

    The outer products of whole blocks are added up, so the plan does not grow with the number of components.
    """
    finite = F.forall(col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = df.where((F.size(col) == size) & finite).select(col)
    sums = _summed(vectors, lambda x: np.append(x.sum(axis=0), len(x))[None], (1, size + 1))[0]
    n = int(sums[-1])
    mean = sums[:-1] / max(n, 1)
    products = _summed(vectors, lambda x: (x - mean).T @ (x - mean), (size, size))
    return Moments(tuple(f"{col}[{i}]" for i in range(size)), n, mean, products / max(n - 1, 1))


def covariance_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``row_name, col_name, mean (of row_name), covariance`` for every ordered pair; all in Spark."""
    wide = _centred_products(df, cols)
    cells = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            s = F.col(f"s{min(i, j)}_{max(i, j)}")
            cov = F.when(F.col("n") > 1, s / (F.col("n") - 1))
            cells.append(F.struct(F.lit(a).alias("row_name"), F.lit(b).alias("col_name"),
                                  F.col(f"m{i}").alias("mean"), cov.alias("covariance")))
    return wide.select(F.inline(F.array(*cells)))


@dataclass(frozen=True)
class LinearFit:
    inputs: tuple[str, ...]
    output: str
    intercept: float
    weights: np.ndarray

    def predict(self) -> Column:
        out = F.lit(self.intercept)
        for c, w in zip(self.inputs, self.weights):
            out = out + F.col(c).cast("double") * F.lit(float(w))
        return out


def least_squares(df: DataFrame, inputs: Sequence[str], outputs: Sequence[str]) -> list[LinearFit]:
    """Ordinary least squares with intercept for each output, from one co-moment pass.

    The centred normal equations ``Cov(X) b = Cov(X, y)`` give the slopes and ``ȳ − b·x̄`` the
    intercept; rows with a null in any input or output are left out.
    """
    cols = [*inputs, *outputs]
    m = moments(complete_rows(df, cols), cols)
    k = len(inputs)
    sxx, sxy = m.cov[:k, :k], m.cov[:k, k:]
    beta = np.linalg.lstsq(sxx, sxy, rcond=None)[0]
    fits = []
    for o, name in enumerate(outputs):
        b = beta[:, o]
        fits.append(LinearFit(tuple(inputs), name, float(m.mean[k + o] - b @ m.mean[:k]), b))
    return fits


def residual_stats(df: DataFrame, fit: LinearFit) -> DataFrame:
    """One row: ``n``, ``sse`` (residual sum of squares), ``sst`` (total sum of squares about the mean)."""
    y = F.col(fit.output).cast("double")
    rows = complete_rows(df, [*fit.inputs, fit.output])
    r = rows.select(y.alias("y"), (y - fit.predict()).alias("e"))
    return r.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("e") * F.col("e")).alias("sse"),
                 (F.var_pop("y") * F.count(F.lit(1))).alias("sst"))


@dataclass(frozen=True)
class Components:
    names: tuple[str, ...]
    n: int
    mean: np.ndarray
    eigenvalues: np.ndarray
    vectors: np.ndarray

    def score(self, j: int) -> Column:
        """Dot product of the centred row with component ``j`` (0-based)."""
        out = F.lit(0.0)
        for c, mu, w in zip(self.names, self.mean, self.vectors[j]):
            out = out + (F.col(c).cast("double") - F.lit(float(mu))) * F.lit(float(w))
        return out


def components_of(m: Moments) -> Components:
    """Eigen-decomposition of the sample covariance.

    Components are ordered by eigenvalue, largest first; each is signed so its largest-magnitude
    loading is positive, which makes the result independent of the solver's sign choice.
    """
    vals, vecs = np.linalg.eigh(m.cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = np.clip(vals[order], 0.0, None), vecs[:, order].T.copy()
    for j in range(len(vecs)):
        if vecs[j][np.argmax(np.abs(vecs[j]))] < 0:
            vecs[j] = -vecs[j]
    return Components(m.names, m.n, m.mean, vals, vecs)


def principal_components(df: DataFrame, cols: Sequence[str]) -> Components:
    """The principal components of the complete rows of ``cols``."""
    return components_of(moments(complete_rows(df, cols), cols))


def reconstruction_errors(df: DataFrame, pc: Components) -> DataFrame:
    """Mean squared reconstruction error from the first k components, for k = 1 … d, one pass.

    Each row's centred values are projected on the first k components and mapped back; the squared
    differences over all cells are summed per row and averaged over rows in one aggregate.
    """
    rows = complete_rows(df, pc.names)
    d = len(pc.names)
    scores = rows.select(*[F.col(c).cast("double").alias(c) for c in pc.names],
                         *[pc.score(j).alias(f"s{j}") for j in range(d)])
    errs = []
    for k in range(1, d + 1):
        e = F.lit(0.0)
        for i, (c, mu) in enumerate(zip(pc.names, pc.mean)):
            rec = F.lit(float(mu))
            for j in range(k):
                rec = rec + F.col(f"s{j}") * F.lit(float(pc.vectors[j][i]))
            diff = F.col(c) - rec
            e = e + diff * diff
        errs.append(F.struct(F.lit(k).alias("k"), F.avg(e).alias("error")))
    return scores.agg(F.array(*errs).alias("e")).select(F.inline("e"))
