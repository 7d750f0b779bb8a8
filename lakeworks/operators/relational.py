"""Projections, filters, joins and set operations.

All of these are thin, declarative compositions: Catalyst pushes the filters into the Parquet scan,
prunes columns and chooses the join strategy (broadcast when a side is known small, sort-merge
otherwise, re-planned at run time by AQE). Nothing here collects to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


# ---------------------------------------------------------------- projections

# ---------------------------------------------------------------- filters

def filter_date_range(df: DataFrame, col: str | Column, first: str, last: str,
                      partition_cols: tuple[str, str] | None = None) -> DataFrame:
    """Inclusive date range. Dates may be written without zero padding (``2016-4-1``).

    With ``partition_cols = (year, month)`` a derived predicate on the partition columns is added, so
    the scan skips whole partitions. Only valid when those columns derive from the same date.
    """
    c = F.col(col) if isinstance(col, str) else col
    lo, hi = F.to_date(F.lit(first)), F.to_date(F.lit(last))
    out = df.where(c.between(lo, hi))
    if partition_cols:
        y, m = partition_cols
        ym = F.col(y) * 100 + F.col(m)
        out = out.where(ym.between(F.year(lo) * 100 + F.month(lo), F.year(hi) * 100 + F.month(hi)))
    return out


# ---------------------------------------------------------------- joins

def _join(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str) -> DataFrame:
    return left.join(right, on=[on] if isinstance(on, str) else list(on), how=how)


def join_inner(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    return _join(left, right, on, "inner")


def join_outer(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Full outer join that keeps one merged key column per name.

    Written as a left join and the right rows without a partner: adaptive execution splits the large
    partitions of these two, but not those of a full outer join, so a very frequent key stays spread.
    """
    alone = _join(right, left.select(*([on] if isinstance(on, str) else on)), on, "left_anti")
    return _join(left, right, on, "left").unionByName(alone, allowMissingColumns=True)


def join_natural_outer(left: DataFrame, right: DataFrame) -> DataFrame:
    """Full outer join on every shared column with null-safe equality; each column appears once.

    m equal rows on the left and n on the right give m·n rows; this is not a set union. Each side
    is first reduced to its distinct rows with a count (a partial aggregate before the shuffle), so
    a row repeated millions of times moves as one row; the m·n copies are generated after the join.
    """
    shared = [c for c in left.columns if c in right.columns]
    lc = left.groupBy(*[F.col(f"`{c}`") for c in left.columns]).agg(F.count(F.lit(1)).alias("__m"))
    rc = right.groupBy(*[F.col(f"`{c}`") for c in right.columns]).agg(F.count(F.lit(1)).alias("__n"))
    lq, rq = lc.alias("l"), rc.alias("r")
    cond = reduce(lambda a, b: a & b, [F.col(f"l.`{c}`").eqNullSafe(F.col(f"r.`{c}`")) for c in shared])
    joined = lq.join(rq, cond, "full")
    copies = F.coalesce(F.col("l.__m"), F.lit(1)) * F.coalesce(F.col("r.__n"), F.lit(1))
    cols = [F.coalesce(F.col(f"l.`{c}`"), F.col(f"r.`{c}`")).alias(c) for c in shared]
    cols += [F.col(f"l.`{c}`") for c in left.columns if c not in shared]
    cols += [F.col(f"r.`{c}`") for c in right.columns if c not in shared]
    expanded = joined.select(*cols, F.explode(F.sequence(F.lit(1), copies)).alias("__copy"))
    return expanded.drop("__copy")


def join_lookup_filter(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                       predicate: Column | None = None) -> DataFrame:
    """Keeps fact rows whose key matches any dimension row meeting ``predicate`` (a semi join).

    No key list passes through the driver; the dimension side is filtered first, and Catalyst
    broadcasts it when its size is under the broadcast threshold.
    """
    d = dim.where(predicate) if predicate is not None else dim
    d = d.select(F.col(dim_key).alias("__k")).distinct()
    return fact.join(d, fact[fact_key] == d["__k"], "left_semi")


def mesh_grid(spark: SparkSession, axes: Mapping[str, tuple[float, float, int]],
              partitions: int | None = None) -> DataFrame:
    """Every point of an evenly spaced mesh: one column per axis ``name -> (start, stop, num)``.

    The points are generated from one ``range`` of the mesh size by mixed-radix index arithmetic,
    so no product of frames is formed and the rows are spread over ``partitions`` tasks. Axis values
    follow ``start + i·(stop − start)/(num − 1)`` (a single point is ``start``).
    """
    total = 1
    for _, _, num in axes.values():
        total *= num
    ids = spark.range(0, total, numPartitions=partitions)
    cols, stride = [], 1
    for name, (start, stop, num) in reversed(list(axes.items())):
        step = (stop - start) / (num - 1) if num > 1 else 0.0
        i = F.floor(F.col("id") / stride) % num
        cols.append((F.lit(float(start)) + i.cast("double") * F.lit(step)).alias(name))
        stride *= num
    return ids.select(*reversed(cols))


# ---------------------------------------------------------------- set operations

# ---------------------------------------------------------------- caller functions
