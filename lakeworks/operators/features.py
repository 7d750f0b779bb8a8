"""Feature preparation: column scaling, polynomial expansion, one-hot codes, splits and batches.

Every statistic a transform needs (min, max, mean, deviation) is computed in one aggregate pass
into a one-row frame, which is broadcast to every task; the transform itself is a ``select`` of
native expressions, so it runs inside whole-stage code generation at any row count.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.operators.ordering import with_position


def column_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: ``{c}__min``, ``{c}__max``, ``{c}__mean``, ``{c}__sd`` (population) per column."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_pop(x).alias(f"{c}__sd")]
    return df.agg(*aggs)


def _scaled(c: str, kind: str) -> Column:
    x = F.col(c).cast("double")
    lo, hi = F.col(f"{c}__min"), F.col(f"{c}__max")
    if kind == "minmax":
        return F.when(x.isNull(), None).when(hi == lo, 0.0).otherwise((x - lo) / (hi - lo))
    if kind == "midrange":
        return F.when(x.isNull(), None).when(hi == lo, 0.0).otherwise((x - (hi + lo) / 2) / (hi - lo))
    if kind == "zscore":
        sd = F.col(f"{c}__sd")
        return F.when(x.isNull(), None).when(sd == 0, 0.0).otherwise((x - F.col(f"{c}__mean")) / sd)
    raise ValueError(f"unknown scaling {kind!r}")


def scale_columns(df: DataFrame, cols: Sequence[str], kind: str, suffix: str,
                  keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns, then ``{c}{suffix}`` for every scaled column, then nothing else.

    ``kind`` is ``minmax`` ((x − min)/(max − min)), ``zscore`` ((x − mean)/population sd) or
    ``midrange`` ((x − (max + min)/2)/(max − min)); a constant column scales to 0, null stays null.
    """
    stats = column_stats(df, cols)
    j = df.crossJoin(F.broadcast(stats))
    return j.select(*keep, *[_scaled(c, kind).alias(f"{c}{suffix}") for c in cols])


def scale_mixed(df: DataFrame, plan: Sequence[tuple[str, str]]) -> Column:
    """An array column of the scaled values for ``(column, kind)`` pairs; needs the stats joined in."""
    return F.array(*[_scaled(c, k) for c, k in plan])


def monomial_indices(n_inputs: int, degree: int) -> list[tuple[int, ...]]:
    """Index tuples i ≤ j ≤ … of every monomial of degree 1 … ``degree``, degree by degree."""
    out: list[tuple[int, ...]] = []
    for d in range(1, degree + 1):
        out += list(itertools.combinations_with_replacement(range(n_inputs), d))
    return out


def polynomial_expand(cols: Sequence[str], degree: int) -> Column:
    """All monomials up to ``degree`` of ``cols`` as one array<double> (null where an input is null)."""
    xs = [F.col(c).cast("double") for c in cols]
    terms = []
    for idx in monomial_indices(len(cols), degree):
        t = xs[idx[0]]
        for i in idx[1:]:
            t = t * xs[i]
        terms.append(t)
    return F.array(*terms)


def monomials(x: np.ndarray, degree: int) -> np.ndarray:
    """The constant 1 and all monomials up to ``degree`` of a block of rows, one per row of the result.

    After the constant they have the order of :func:`monomial_indices`, so a lower degree has the first ones of a higher.
    """
    inputs = np.ascontiguousarray(x.T)
    # found[i]: the monomials of one degree in which input i is the first
    found, out = [column[None] for column in inputs], [np.ones((1, len(x)))]
    for d in range(degree):
        if d:
            found = [column * np.concatenate(found[i:]) for i, column in enumerate(inputs)]
        out += found
    return np.concatenate(out)


def monomial_factors(n_inputs: int, degree: int) -> tuple[int, int, np.ndarray]:
    """Splits monomials up to ``degree`` into two factors of about half of it each.

    Returns the largest degrees of the factors, and for each monomial its place in the table of all pairs of factors.
    """
    low, high = degree // 2, degree - degree // 2
    at = {terms: i for i, terms in enumerate([(), *monomial_indices(n_inputs, high)])}
    return low, high, np.array([at[terms[high:]] * len(at) + at[terms[:high]] for terms in [(), *monomial_indices(n_inputs, degree)]])


def one_hot(df: DataFrame, col: str, name: str = "onehot") -> DataFrame:
    """Adds an array<int> code over the distinct values of ``col`` sorted by code point.

    The category list is a distinct aggregate gathered into one sorted array (its size is the
    number of categories, which a one-hot code needs in full on every row anyway); the array is
    broadcast and each row finds its slot with ``array_position``.
    """
    cats = df.select(col).distinct().agg(F.array_sort(F.collect_list(col)).alias("__cats"))
    # Built from zero runs around the one slot, so each row costs one pass over its code.
    j = df.crossJoin(F.broadcast(cats))
    slot = F.array_position("__cats", F.col(col)).cast("int")
    n = F.size("__cats")
    ones = F.concat(F.array_repeat(F.lit(0), slot - 1), F.array(F.lit(1)), F.array_repeat(F.lit(0), n - slot))
    code = F.when(F.coalesce(slot, F.lit(0)) > 0, ones).otherwise(F.array_repeat(F.lit(0), n))
    return j.withColumn(name, code.cast("array<int>")).drop("__cats")


def hash_fraction(seed: int, *cols: str | Column) -> Column:
    """A value in [0, 1) fixed by the seed and the given columns (same on any partitioning)."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)


def split_by_key(df: DataFrame, key: str, test_fraction: float, seed: int, col: str = "split") -> DataFrame:
    """``train``/``test`` per row; every row of one key value lands on the same side."""
    side = F.when(hash_fraction(seed, key) < test_fraction, "test").otherwise("train")
    return df.withColumn(col, side)


def shuffle_batches(df: DataFrame, batch_size: int, seed: int) -> DataFrame:
    """A seeded permutation ``pos`` 0 … n − 1 and ``batch = pos div batch_size``.

    The shuffle order is the hash of the seed and the whole row; rows equal in everything share a
    hash and take consecutive positions in either order (they are indistinguishable). Positions come
    from the range-partitioned ordered scan, never from a single-task window.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in df.columns])
    keyed = df.withColumn("__key", key)
    pos = with_position(keyed, ["__key"], col="pos")
    return pos.withColumn("batch", F.floor(F.col("pos") / batch_size).cast("bigint")).drop("__key")
