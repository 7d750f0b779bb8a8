"""Aggregations and profiles.

Every operator here is a single aggregate (with map-side partial aggregation), so it shuffles only
one small partial row per group and task. Column-wise profiles compute all columns in one pass
and then unpivot the single result row, instead of one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.operators.ordering import running_in_groups

FLOAT_TYPES = (T.FloatType, T.DoubleType)
QUARTILES = (0.25, 0.5, 0.75)


def distinct_rows(df: DataFrame) -> DataFrame:
    return df.dropDuplicates()


def count_distinct(df: DataFrame, col: str) -> DataFrame:
    """Exact number of distinct values; null counts as one value."""
    return df.select(col).distinct().agg(F.count(F.lit(1)).alias("n"))


def missing_profile(df: DataFrame) -> DataFrame:
    """Null, NaN and present counts per column, in one aggregate pass.

    NaN is counted only for float columns; a blank string is present.
    """
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"{f.name}__nulls"))
        nan = F.count_if(F.isnan(c)) if isinstance(f.dataType, FLOAT_TYPES) else F.lit(0).cast("bigint")
        aggs.append(nan.alias(f"{f.name}__nans"))
    aggs.append(F.count(F.lit(1)).alias("__rows"))
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{f.name}', `{f.name}__nulls`, `{f.name}__nans`" for f in df.schema.fields)
    long = wide.selectExpr(f"stack({len(df.schema.fields)}, {stack}) AS (column_name, nulls, nans)", "__rows")
    return long.select(
        "column_name",
        F.col("nulls").cast("bigint").alias("nulls"),
        F.col("nans").cast("bigint").alias("nans"),
        (F.col("__rows") - F.col("nulls") - F.col("nans")).cast("bigint").alias("present"),
    )


def quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """``column_name, q``: exact quantiles per column, linear between order statistics; nulls are ignored.

    Equal values are counted first. The counts are then added up in value order over many tasks, so no task
    holds all distinct values of a column.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in cols])
    values = df.select(F.explode(pairs).alias("p")).select("p.*").where(F.col("x").isNotNull())
    counts = values.groupBy("column_name", "x").agg(F.count(F.lit(1)).alias("same"))
    ranked = running_in_groups(counts, ["column_name"], ["x"], ["same"])
    totals = ranked.groupBy("column_name").agg(F.sum("same").alias("n"))

    def at(index: Column) -> Column:
        here = (F.col("running_same") > index) & (F.col("running_same") - F.col("same") <= index)
        return F.max(F.when(here, F.col("x")))

    found = []
    for p in probs:
        place = (F.col("n") - 1) * F.lit(float(p))
        low = at(F.floor(place))
        found.append(low + (at(F.ceil(place)) - low) * F.max(place - F.floor(place)))
    return ranked.join(totals, "column_name").groupBy("column_name").agg(F.array(*found).alias("q"))


def describe(df: DataFrame, cols: Sequence[str], approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample std, population variance, min, quartiles and max per column.

    Quartiles interpolate linearly between order statistics and are exact; ``approx=True`` takes them
    from ``percentile_approx``'s bounded sketch in the same pass as all other figures.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        q = F.percentile_approx(x, F.array(*[F.lit(p) for p in QUARTILES]), accuracy) if approx else F.lit(None)
        aggs.append(F.struct(
            F.lit(c).alias("column_name"), F.count(x).alias("count"), F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"), F.var_pop(x).alias("var_pop"), F.min(x).alias("min"),
            q.alias("q"), F.max(x).alias("max")).alias(f"s{len(aggs)}"))
    wide = df.agg(*aggs)
    long = wide.select(F.explode(F.array(*[F.col(f"s{i}") for i in range(len(cols))])).alias("s"))
    if not approx:
        exact = quantiles(df, cols, QUARTILES)
        long = long.join(exact, F.col("s.column_name") == exact["column_name"], "left").select(F.col("s").withField("q", F.col("q")).alias("s"))
    return long.select(
        F.col("s.column_name").alias("column_name"), F.col("s.count").cast("bigint").alias("count"),
        F.col("s.mean").alias("mean"), F.col("s.std").alias("std"), F.col("s.var_pop").alias("var_pop"),
        F.col("s.min").alias("min"), F.get(F.col("s.q"), 0).alias("q25"), F.get(F.col("s.q"), 1).alias("q50"),
        F.get(F.col("s.q"), 2).alias("q75"), F.col("s.max").alias("max"))


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width bins between min and max; the last bin is closed; empty bins have n = 0.

    One pass for the bounds (a one-row frame, broadcast to every task), one aggregate for the counts.
    A value's bin is the i with ``min + i·w ≤ x < min + (i+1)·w`` evaluated in the same double
    arithmetic as the reported bounds, so edge values land where the bounds say.
    """
    x = F.col(col).cast("double")
    vals = df.select(x.alias("x")).where(F.col("x").isNotNull())
    stats = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("total"))
    stats = stats.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    j = vals.crossJoin(F.broadcast(stats))
    guess = F.floor(F.try_divide(F.col("x") - F.col("lo"), F.col("w")))
    b0 = F.coalesce(guess, F.lit(0))
    lower = F.col("lo") + b0 * F.col("w")
    upper = F.col("lo") + (b0 + 1) * F.col("w")
    b = b0 - F.when(F.col("x") < lower, 1).otherwise(0) + F.when(F.col("x") >= upper, 1).otherwise(0)
    b = F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1)).cast("int")
    counts = j.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(stats))
    out = grid.join(counts, "bin", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return out.select(
        "bin",
        (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        n.alias("n"),
        F.try_divide(n.cast("double"), F.col("total") * F.col("w")).alias("density"),
    )
