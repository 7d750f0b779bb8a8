"""Scoring patients with fixed models and evaluating fixed scores.

A linear boundary (decision value, distance, margin flag), a two-unit ReLU network over min-max
scaled inputs, and a logistic score of glucose and BMI that feeds the evaluation queries (confusion
counts, threshold scores, ROC points, losses). All of it is built-in column arithmetic inside
whole-stage code generation; the only shuffles are the partial aggregations of the metrics and the
one-row statistics of the scaling, broadcast back.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import features as feat
from lakeworks.operators import metrics
from lakeworks.plans.patients import LABEL, read_patients

# Fixed linear boundary: f = PlasmaGlucose/32 + BMI/8 − 8, so w = (1/32, 1/8) and ‖w‖ = √17/32.
BOUNDARY_W = (1 / 32, 1 / 8)
BOUNDARY_B = -8.0
BOUNDARY_NORM = math.sqrt(17) / 32


def decision_grid(spark: SparkSession, w: tuple[float, float], b: float, x_axis: tuple[str, float, float, int],
                  y_axis: tuple[str, float, float, int]) -> tuple[DataFrame, DataFrame]:
    """Scores an evenly spaced mesh with ``f = w·(x, y) + b`` and finds the boundary on each line.

    Returns ``(mesh, crossings)``: the mesh rows ``x, y, f``, and per x line the y where ``f``
    changes sign between neighbouring points, by linear interpolation. A line is ``num`` points, so
    the per-line window is bounded by the mesh resolution, not by any data size.
    """
    from pyspark.sql import Window

    from lakeworks.operators.relational import mesh_grid

    (xn, x0, x1, nx), (yn, y0, y1, ny) = x_axis, y_axis
    mesh = mesh_grid(spark, {xn: (x0, x1, nx), yn: (y0, y1, ny)})
    scored = mesh.withColumn("f", F.col(xn) * w[0] + F.col(yn) * w[1] + F.lit(b))
    line = Window.partitionBy(xn).orderBy(yn)
    prev = scored.select(xn, yn, "f", F.lag(yn).over(line).alias("__py"), F.lag("f").over(line).alias("__pf"))
    change = prev.where(F.signum("f") != F.signum("__pf"))
    at = F.col("__py") + (F.col(yn) - F.col("__py")) * (-F.col("__pf")) / (F.col("f") - F.col("__pf"))
    return scored, change.select(xn, at.alias(f"{yn}_boundary"))


def svm_margins(spark: SparkSession, root: str) -> DataFrame:
    p = read_patients(spark, root)
    f = F.col("PlasmaGlucose") * BOUNDARY_W[0] + F.col("BMI") * BOUNDARY_W[1] + F.lit(BOUNDARY_B)
    y = F.when(F.col(LABEL) == 1, 1.0).otherwise(-1.0)
    return p.select("PatientID", f.alias("f"), (f / BOUNDARY_NORM).alias("distance"), (y * f <= 1).alias("support"))


def _relu(x: Column) -> Column:
    return F.greatest(x, F.lit(0.0))


def _sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def network_score(spark: SparkSession, root: str) -> DataFrame:
    """Two hidden ReLU units over four min-max scaled inputs, then a sigmoid output unit.

    Null stays null through ``greatest`` only if we say so: Spark's ``greatest`` skips nulls, so a
    null input is carried explicitly.
    """
    cols = ["PlasmaGlucose", "BMI", "Age", "Pregnancies"]
    x = feat.scale_columns(read_patients(spark, root), cols, "minmax", "_n", keep=["PatientID"])
    g, b, a, pr = (F.col(f"{c}_n") for c in cols)
    h1 = F.when((g + b).isNull(), None).otherwise(_relu(g + b - 0.5))
    h2 = F.when((a + pr).isNull(), None).otherwise(_relu(a + pr - 0.5))
    return x.select("PatientID", _sigmoid(2 * h1 + h2 - 1).alias("score"))


def glucose_bmi_score(patients: DataFrame) -> DataFrame:
    """``score`` = logistic of 0.04·(glucose − 120) + 0.08·(BMI − 32), rounded to 2 decimals; ``label``.

    Rows without BMI cannot be scored and are left out.
    """
    z = 0.04 * (F.col("PlasmaGlucose") - 120) + 0.08 * (F.col("BMI") - 32)
    return patients.where(F.col("BMI").isNotNull()).select(
        F.round(_sigmoid(z), 2).alias("score"), F.col(LABEL).alias("label"))


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return glucose_bmi_score(read_patients(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return metrics.confusion_counts(_scored(spark, root))


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.threshold_scores(metrics.confusion_counts(_scored(spark, root)))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return metrics.roc_points(_scored(spark, root))


def loss_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.probability_losses(_scored(spark, root))


SVM_MARGINS_SQL = """
SELECT PatientID, PlasmaGlucose / 32.0 + BMI / 8.0 - 8 AS f, (PlasmaGlucose / 32.0 + BMI / 8.0 - 8) / (SQRT(17) / 32) AS distance,
       (CASE WHEN Diabetic = 1 THEN 1 ELSE -1 END) * (PlasmaGlucose / 32.0 + BMI / 8.0 - 8) <= 1 AS support
FROM patients
"""

NETWORK_SCORE_SQL = """
WITH s AS (SELECT MIN(PlasmaGlucose) g0, MAX(PlasmaGlucose) g1, MIN(BMI) b0, MAX(BMI) b1, MIN(Age) a0, MAX(Age) a1,
                  MIN(Pregnancies) p0, MAX(Pregnancies) p1 FROM patients),
n AS (
  SELECT PatientID,
         CASE WHEN g1 = g0 THEN 0.0 ELSE (PlasmaGlucose - g0) / (g1 - g0) END AS g,
         CASE WHEN b1 = b0 THEN 0.0 ELSE (BMI - b0) / (b1 - b0) END AS b,
         CASE WHEN a1 = a0 THEN 0.0 ELSE (Age - a0) / (a1 - a0) END AS a,
         CASE WHEN p1 = p0 THEN 0.0 ELSE (Pregnancies - p0) / (p1 - p0) END AS p
  FROM patients, s)
SELECT PatientID,
       1 / (1 + EXP(-(2 * CASE WHEN g + b IS NULL THEN NULL WHEN g + b - 0.5 > 0 THEN g + b - 0.5 ELSE 0 END
                      + CASE WHEN a + p IS NULL THEN NULL WHEN a + p - 0.5 > 0 THEN a + p - 0.5 ELSE 0 END - 1))) AS score
FROM n
"""

SCORED_SQL = """
scored AS (
  SELECT ROUND(1 / (1 + EXP(-(0.04 * (PlasmaGlucose - 120) + 0.08 * (BMI - 32)))), 2) AS score, Diabetic AS label
  FROM patients WHERE BMI IS NOT NULL)
"""

COUNTS_SQL = """
SELECT COUNT(*) FILTER (WHERE score <= 0.5 AND label <> 1) AS tn, COUNT(*) FILTER (WHERE score > 0.5 AND label <> 1) AS fp,
       COUNT(*) FILTER (WHERE score <= 0.5 AND label = 1) AS fn, COUNT(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp
FROM scored
"""

CONFUSION_MATRIX_SQL = f"WITH {SCORED_SQL}{COUNTS_SQL}"

CLASSIFICATION_METRICS_SQL = f"""
WITH {SCORED_SQL}, c AS ({COUNTS_SQL})
SELECT CASE WHEN tp + tn + fp + fn = 0 THEN NULL ELSE (tp + tn) / (tp + tn + fp + fn) END AS accuracy,
       CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN NULL ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""

ROC_CURVE_SQL = f"""
WITH {SCORED_SQL}, t AS (SELECT DISTINCT score AS threshold FROM scored),
tot AS (SELECT COUNT(*) FILTER (WHERE label = 1) AS P, COUNT(*) FILTER (WHERE label <> 1) AS N FROM scored)
SELECT threshold,
       (SELECT COUNT(*) FROM scored WHERE score >= threshold AND label = 1) AS tp,
       (SELECT COUNT(*) FROM scored WHERE score >= threshold AND label <> 1) AS fp,
       CASE WHEN P = 0 THEN NULL ELSE (SELECT COUNT(*) FROM scored WHERE score >= threshold AND label = 1) / P END AS tpr,
       CASE WHEN N = 0 THEN NULL ELSE (SELECT COUNT(*) FROM scored WHERE score >= threshold AND label <> 1) / N END AS fpr
FROM t, tot
"""

LOSS_METRICS_SQL = f"""
WITH {SCORED_SQL}
SELECT AVG((score - label) * (score - label)) AS mse,
       -AVG(label * LN(LEAST(GREATEST(score, 1e-7), 1 - 1e-7)) + (1 - label) * LN(1 - LEAST(GREATEST(score, 1e-7), 1 - 1e-7))) AS bce
FROM scored
"""
