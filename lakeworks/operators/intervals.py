"""Shortest intervals that hold a given share of a group's weight."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def shortest_intervals(df: DataFrame, group: Sequence[str], value: str, weight: str, share: float) -> DataFrame:
    """Per group the shortest interval [``first``, ``last``] of values that holds at least ``share`` of its weight.

    Of equally short ones the heaviest counts, then the lowest. Also returns ``inside``, the weight in the interval, and
    ``total``. Rows with a null value, or a weight that is null or not above 0, are left out.

    Weights of equal values are added up first, so a group takes as many rows as it has different values however many
    samples it holds. An interval that starts at a value must reach the weight before that value plus the share. Reached
    and needed weights are sorted together, and the next value that reaches what is needed is its end. This takes one
    sort instead of comparing all pairs.
    """
    same = Window.partitionBy(*group)
    points = df.where(F.col(value).isNotNull() & (F.col(weight) > 0)).groupBy(*group, value).agg(F.sum(weight).alias("w"))
    points = points.select(*group, F.col(value).alias("v"), "w", F.sum("w").over(same.orderBy(value)).alias("reached"),
                           F.sum("w").over(same).alias("total"))
    marks = points.withColumn("mark", F.explode(F.array(
        F.struct(F.col("reached").cast("double").alias("at"), F.struct("v", "reached").alias("end")),
        F.struct((F.col("reached") - F.col("w") + share * F.col("total")).alias("at"), F.lit(None).alias("end")))))
    # From the top down, the last end so far is the lowest one that reaches the mark; equal marks count.
    down = same.orderBy(F.desc("mark.at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = marks.withColumn("end", F.min("mark.end").over(down)).where(F.col("mark.end").isNull() & F.col("end").isNotNull())
    inside = F.col("end.reached") - F.col("reached") + F.col("w")
    best = F.min(F.struct((F.col("end.v") - F.col("v")).alias("length"), (-inside).alias("lighter"), F.col("v").alias("first"), F.col("end.v").alias("last")))
    return found.groupBy(*group).agg(best.alias("best"), F.first("total").alias("total")).select(
        *group, "best.first", "best.last", (-F.col("best.lighter")).alias("inside"), "total")
