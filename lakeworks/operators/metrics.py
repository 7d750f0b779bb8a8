"""Evaluation of scored rows: confusion counts, threshold scores, ROC points and losses.

Every metric is one partial aggregation (map-side combine, one small row per task), so it costs one
pass over the scored rows whatever their number. The ROC curve first reduces the rows to one row per
distinct score, then takes running totals in descending score order with the range-partitioned scan,
so even a continuous score with billions of distinct values never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.operators.ordering import running_in_groups


def _flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0)


def confusion_counts(df: DataFrame, score: str = "score", label: str = "label", threshold: float = 0.5) -> DataFrame:
    """One row ``tn, fp, fn, tp``; positive prediction when ``score > threshold``, positive label when 1."""
    pred = F.col(score) > F.lit(threshold)
    pos = F.col(label) == 1
    return df.agg(
        F.sum(_flag(~pred & ~pos)).cast("bigint").alias("tn"), F.sum(_flag(pred & ~pos)).cast("bigint").alias("fp"),
        F.sum(_flag(~pred & pos)).cast("bigint").alias("fn"), F.sum(_flag(pred & pos)).cast("bigint").alias("tp"),
    ).na.fill(0)


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, None).otherwise(num.cast("double") / den)


def threshold_scores(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 from a confusion-count row; null where a denominator is 0."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return counts.select(
        _ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"), _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"), _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def roc_points(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """``threshold, tp, fp, tpr, fpr`` at every distinct score t, counting rows with score ≥ t."""
    per_score = df.where(F.col(score).isNotNull()).groupBy(score).agg(
        F.sum(_flag(F.col(label) == 1)).cast("bigint").alias("pos"),
        F.sum(_flag(F.col(label) != 1)).cast("bigint").alias("neg"))
    totals = per_score.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    ranked = running_in_groups(per_score.withColumn("__desc", -F.col(score)), [], ["__desc"], ["pos", "neg"])
    return ranked.crossJoin(F.broadcast(totals)).select(
        F.col(score).cast("double").alias("threshold"), F.col("running_pos").cast("bigint").alias("tp"),
        F.col("running_neg").cast("bigint").alias("fp"),
        _ratio(F.col("running_pos"), F.col("P")).alias("tpr"), _ratio(F.col("running_neg"), F.col("N")).alias("fpr"))


def probability_losses(df: DataFrame, score: str = "score", label: str = "label", eps: float = 1e-7) -> DataFrame:
    """Mean squared error and mean binary cross-entropy (probabilities clamped to [eps, 1 − eps])."""
    p, y = F.col(score).cast("double"), F.col(label).cast("double")
    q = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    return df.agg(
        F.avg((p - y) * (p - y)).alias("mse"),
        (-F.avg(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))).alias("bce"))
