"""Per-physician Bayesian estimates: diabetes-rate posteriors and a normal model of glucose.

Every estimate starts from the patient–physician pairs (inner join on the patient id; repeated ids
pair with every match). Spark reduces each physician's pairs to sufficient statistics with a partial
(map-side) aggregation, so a physician holding a third of all rows costs one partial row per task,
not one giant group. The closed forms (Beta moments) stay in SQL expressions; the integrals (normal
model, shortest interval) run in an Arrow-batched pandas function over the table of statistics,
which has one row per physician and a fixed cost per row whatever the group size.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.posterior import beta_hdi, normal_model_intervals, normal_model_posterior
from lakeworks.operators.ordering import running_in_groups
from lakeworks.plans.patients import PATIENT_COLUMNS, read_doctors, read_patients

# Priors of the glucose model: μ ~ Uniform[80, 130], σ ~ Half-Normal(scale 40).
MU_LOW, MU_HIGH, SIGMA_SCALE = 80.0, 130.0, 40.0
# Probability held by the highest-density interval, and the matching two-sided normal quantile.
HDI_MASS = 0.94
Z94 = 1.8808


def physician_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every (patient row, physician row) with the same patient id."""
    return read_patients(spark, root).join(read_doctors(spark, root), "PatientID")


def rate_posterior(pairs: DataFrame) -> DataFrame:
    """Beta(1 + s, 1 + n − s) posterior of the diabetes rate per physician (uniform prior)."""
    stats = pairs.groupBy("Physician").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("Diabetic") == 1, 1).otherwise(0)).cast("bigint").alias("s"))
    a = (F.lit(1.0) + F.col("s")).alias("alpha")
    b = (F.lit(1.0) + F.col("n") - F.col("s")).alias("beta")
    out = stats.select("Physician", "n", "s", a, b)
    total = F.col("alpha") + F.col("beta")
    return out.select(
        "*", (F.col("alpha") / total).alias("mean"),
        F.sqrt(F.col("alpha") * F.col("beta") / (total * total * (total + 1))).alias("sd"))


def physician_rate_posterior(spark: SparkSession, root: str) -> DataFrame:
    return rate_posterior(physician_pairs(spark, root))


def sequential_rate_posterior(spark: SparkSession, root: str) -> DataFrame:
    """Posterior mean after each pair of a physician, pairs taken in patient order.

    The running count and running sum per physician come from the skew-safe grouped scan, so a
    physician with most of the pairs is still numbered by many tasks.
    """
    pairs = physician_pairs(spark, root)
    ordered = running_in_groups(pairs, ["Physician"], PATIENT_COLUMNS, ["Diabetic"], position="k")
    return ordered.select(
        "Physician", "k", "PatientID", F.col("Diabetic").alias("outcome"),
        F.col("running_Diabetic").cast("bigint").alias("successes"),
        ((F.lit(1.0) + F.col("running_Diabetic")) / (F.lit(2.0) + F.col("k"))).alias("mean"))


def rate_highest_density_interval(spark: SparkSession, root: str, mass: float = HDI_MASS) -> DataFrame:
    post = rate_posterior(physician_pairs(spark, root)).select("Physician", "alpha", "beta")

    def hdi(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            bounds = [beta_hdi(a, c, mass) for a, c in zip(b["alpha"], b["beta"])]
            yield pd.DataFrame({"Physician": b["Physician"], "lo": [x[0] for x in bounds],
                                "hi": [x[1] for x in bounds]})

    return post.mapInPandas(hdi, "Physician string, lo double, hi double")


def glucose_stats(pairs: DataFrame, value: str = "PlasmaGlucose") -> DataFrame:
    """n, mean and centred sum of squares of ``value`` per physician (Spark's stable moment merge)."""
    x = F.col(value).cast("double")
    return pairs.groupBy("Physician").agg(
        F.count(x).alias("n"), F.avg(x).alias("xbar"), (F.var_pop(x) * F.count(x)).alias("ss"))


def normal_posterior(stats: DataFrame, mu_lo: float = MU_LOW, mu_hi: float = MU_HIGH,
                     sigma_scale: float = SIGMA_SCALE) -> DataFrame:
    """Posterior moments of μ and σ per physician under the normal model with the given priors."""

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [normal_model_posterior(int(n), float(m), float(ss), mu_lo, mu_hi, sigma_scale)
                    for n, m, ss in zip(b["n"], b["xbar"], b["ss"])]
            out = pd.DataFrame(rows, columns=["mu_mean", "mu_sd", "sigma_mean", "sigma_sd", "sigma_sq_mean"])
            out.insert(0, "n", b["n"].astype("int64").to_numpy())
            out.insert(0, "Physician", b["Physician"].to_numpy())
            yield out

    schema = ("Physician string, n bigint, mu_mean double, mu_sd double, sigma_mean double, sigma_sd double, "
              "sigma_sq_mean double")
    return stats.where(F.col("n") > 0).mapInPandas(moments, schema)


def glucose_normal_posterior(spark: SparkSession, root: str) -> DataFrame:
    post = normal_posterior(glucose_stats(physician_pairs(spark, root)))
    return post.drop("sigma_sq_mean")


def glucose_posterior_intervals(spark: SparkSession, root: str, mass: float = HDI_MASS) -> DataFrame:
    """Shortest intervals that hold ``mass`` of the posterior of μ and of σ per physician; null where there is no posterior."""
    bounds = ["mu_lo", "mu_hi", "sigma_lo", "sigma_hi"]

    def intervals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [normal_model_intervals(int(n), float(m), float(ss), MU_LOW, MU_HIGH, SIGMA_SCALE, mass)
                     for n, m, ss in zip(b["n"], b["xbar"], b["ss"])]
            yield pd.concat([b[["Physician", "n"]], pd.DataFrame(found, columns=bounds, index=b.index, dtype="float64")], axis=1)

    stats = glucose_stats(physician_pairs(spark, root)).where(F.col("n") > 0)
    return stats.mapInPandas(intervals, "Physician string, n bigint, " + ", ".join(f"{c} double" for c in bounds))


def glucose_predictive_check(spark: SparkSession, root: str, z: float = Z94) -> DataFrame:
    """Share of each physician's glucose values inside the central 94% of the posterior predictive.

    The predictive is summarised by its mean E[μ] and variance E[σ²] + Var[μ]. The per-physician
    summary joins back to the pairs (Spark broadcasts it when small), and the share is a partial
    aggregation again.
    """
    pairs = physician_pairs(spark, root)
    post = normal_posterior(glucose_stats(pairs)).select(
        "Physician", F.col("mu_mean").alias("pred_mean"),
        (F.col("sigma_sq_mean") + F.col("mu_sd") * F.col("mu_sd")).alias("pred_var"))
    inside = F.abs(F.col("PlasmaGlucose") - F.col("pred_mean")) <= F.lit(z) * F.sqrt("pred_var")
    return pairs.join(post, "Physician").groupBy("Physician", "pred_mean", "pred_var").agg(
        F.avg(F.when(inside, 1.0).otherwise(0.0)).alias("coverage"))


PHYSICIAN_RATE_POSTERIOR_SQL = """
WITH s AS (
  SELECT d.Physician, COUNT(*) AS n, SUM(CASE WHEN p.Diabetic = 1 THEN 1 ELSE 0 END)::BIGINT AS s
  FROM patients p JOIN doctors d ON p.PatientID = d.PatientID GROUP BY d.Physician
), ab AS (SELECT Physician, n, s, 1.0 + s AS alpha, 1.0 + n - s AS beta FROM s)
SELECT Physician, n, s, alpha, beta, alpha / (alpha + beta) AS mean,
       SQRT(alpha * beta / ((alpha + beta) * (alpha + beta) * (alpha + beta + 1))) AS sd
FROM ab
"""

SEQUENTIAL_RATE_POSTERIOR_SQL = """
WITH pr AS (SELECT p.*, d.Physician FROM patients p JOIN doctors d ON p.PatientID = d.PatientID),
w AS (
  SELECT Physician, PatientID, Diabetic,
         ROW_NUMBER() OVER o AS k, SUM(Diabetic) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS succ
  FROM pr
  WINDOW o AS (PARTITION BY Physician ORDER BY PatientID NULLS FIRST, Pregnancies NULLS FIRST,
               PlasmaGlucose NULLS FIRST, DiastolicBloodPressure NULLS FIRST, TricepsThickness NULLS FIRST,
               SerumInsulin NULLS FIRST, BMI NULLS FIRST, DiabetesPedigree NULLS FIRST, Age NULLS FIRST,
               Diabetic NULLS FIRST)
)
SELECT Physician, k, PatientID, Diabetic AS outcome, succ::BIGINT AS successes, (1.0 + succ) / (2.0 + k) AS mean
FROM w
"""
