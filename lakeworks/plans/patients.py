"""Patient measurements and physicians: merges, scaling, feature vectors, summaries and linear models.

``patients`` holds eight clinical measurements and a diabetes label per row (a patient id can repeat
with other measurements); ``doctors`` maps patient ids to physicians. Scaling statistics are one
aggregate pass broadcast back as a one-row frame; models reduce the rows to a bounded co-moment
matrix in Spark and solve it on the driver; positions come from the range-partitioned ordered scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import aggregate as agg
from lakeworks.operators import features as feat
from lakeworks.operators import linalg
from lakeworks.operators.ordering import join_by_position
from lakeworks.operators.relational import join_inner, join_natural_outer, join_outer

PATIENTS_SCHEMA = (
    "PatientID bigint, Pregnancies bigint, PlasmaGlucose bigint, DiastolicBloodPressure bigint, "
    "TricepsThickness bigint, SerumInsulin bigint, BMI double, DiabetesPedigree double, Age bigint, "
    "Diabetic bigint"
)
DOCTORS_SCHEMA = "PatientID bigint, Physician string"
PATIENT_COLUMNS = [c.strip().split(" ")[0] for c in PATIENTS_SCHEMA.split(",")]
MEASURES = ["Pregnancies", "PlasmaGlucose", "DiastolicBloodPressure", "TricepsThickness", "SerumInsulin",
            "BMI", "DiabetesPedigree", "Age"]
LABEL = "Diabetic"


def read_patients(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(PATIENTS_SCHEMA).parquet(f"{root}/patients.parquet")


def read_doctors(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(DOCTORS_SCHEMA).parquet(f"{root}/doctors.parquet")


# ---------------------------------------------------------------- merges

def patient_roster_merge(spark: SparkSession, root: str) -> DataFrame:
    """Every patient row with every physician row of its id; unmatched rows of either side kept."""
    return join_outer(read_patients(spark, root), read_doctors(spark, root), "PatientID").select(
        *PATIENT_COLUMNS, "Physician")


def patient_doctor_inner(spark: SparkSession, root: str) -> DataFrame:
    """Patients that have a physician, with the physician, glucose and label."""
    return join_inner(read_patients(spark, root), read_doctors(spark, root), "PatientID").select(
        "PatientID", "Physician", "PlasmaGlucose", "Diabetic")


def patient_vertical_merge(spark: SparkSession, root: str) -> DataFrame:
    """Two overlapping extracts (Age < 40, Age ≥ 30) merged on all columns, null equal to null."""
    p = read_patients(spark, root)
    return join_natural_outer(p.where(F.col("Age") < 40), p.where(F.col("Age") >= 30)).select(*PATIENT_COLUMNS)


def patients_side_by_side(spark: SparkSession, root: str) -> DataFrame:
    """Patients (sorted by all columns) and physicians (sorted by id, name) paired by position."""
    left = read_patients(spark, root).select("PatientID", "Diabetic", *[F.col(c).alias(f"__{c}") for c in PATIENT_COLUMNS])
    right = read_doctors(spark, root).select(F.col("PatientID").alias("doctor_id"), "Physician")
    both = join_by_position(left, right, [f"__{c}" for c in PATIENT_COLUMNS], ["doctor_id", "Physician"])
    return both.select("pos", "PatientID", "Diabetic", "doctor_id", "Physician")


# ---------------------------------------------------------------- scaling and features

def _scaled(spark: SparkSession, root: str, kind: str, suffix: str) -> DataFrame:
    p = read_patients(spark, root)
    out = feat.scale_columns(p, MEASURES, kind, suffix, keep=["PatientID", LABEL])
    return out.select("PatientID", *[f"{c}{suffix}" for c in MEASURES], LABEL)


def patient_minmax_scaling(spark: SparkSession, root: str) -> DataFrame:
    return _scaled(spark, root, "minmax", "_norm")


def patient_zscore_scaling(spark: SparkSession, root: str) -> DataFrame:
    return _scaled(spark, root, "zscore", "_z")


def patient_midrange_scaling(spark: SparkSession, root: str) -> DataFrame:
    return _scaled(spark, root, "midrange", "_mid")


def physician_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """A 0/1 code per doctors row over every distinct physician name (exact text, code-point order)."""
    return feat.one_hot(read_doctors(spark, root), "Physician").select("PatientID", "Physician", "onehot")


def polynomial_features(spark: SparkSession, root: str, degree: int = 3) -> DataFrame:
    """All monomials of the eight measurements up to ``degree`` (164 values for degree 3)."""
    p = read_patients(spark, root)
    return p.select("PatientID", feat.polynomial_expand(MEASURES, degree).alias("features"), LABEL)


LOG_INPUTS = ["SerumInsulin", "DiabetesPedigree"]
FEATURE_PLAN = [("Pregnancies", "minmax"), ("PlasmaGlucose", "zscore"), ("DiastolicBloodPressure", "zscore"),
                ("TricepsThickness", "zscore"), ("SerumInsulin", "minmax"), ("BMI", "zscore"),
                ("DiabetesPedigree", "minmax"), ("Age", "minmax")]


def feature_vectors(p: DataFrame) -> DataFrame:
    """Complete rows, base-10 log of insulin and pedigree, then per-column min-max or z-score."""
    rows = linalg.complete_rows(p, MEASURES)
    logged = rows.select("PatientID", LABEL, *[
        (F.log10(F.col(c)) if c in LOG_INPUTS else F.col(c).cast("double")).alias(c) for c in MEASURES])
    stats = feat.column_stats(logged, MEASURES)
    j = logged.crossJoin(F.broadcast(stats))
    return j.select("PatientID", feat.scale_mixed(j, FEATURE_PLAN).alias("features"), F.col(LABEL).alias("label"))


def patient_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    return feature_vectors(read_patients(spark, root))


def patient_train_test_split(spark: SparkSession, root: str, test_fraction: float = 0.3,
                             seed: int = 42) -> DataFrame:
    """Train/test side per row from a seeded hash of the patient id, so an id never straddles."""
    return feat.split_by_key(read_patients(spark, root), "PatientID", test_fraction, seed)


def patient_shuffle_batches(spark: SparkSession, root: str, batch_size: int = 4000, seed: int = 7) -> DataFrame:
    """A seeded permutation of the rows cut into mini-batches of ``batch_size``."""
    out = feat.shuffle_batches(read_patients(spark, root), batch_size, seed)
    return out.select("PatientID", "PlasmaGlucose", "BMI", "Age", LABEL, "pos", "batch")


# ---------------------------------------------------------------- summaries

def patient_describe(spark: SparkSession, root: str) -> DataFrame:
    return agg.describe(read_patients(spark, root), [*MEASURES, LABEL])


def glucose_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    return agg.histogram(read_patients(spark, root), "PlasmaGlucose", bins)


def later_occurrences(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Every row of a key after its first in ``order`` (nulls first); exact repeats of it count.

    Distinct rows are counted (a partial aggregate, so a key holding a third of the data still
    shuffles one row per distinct value); the first row of each key is a ``min`` over a struct of
    the ordering columns, also partially aggregated. A row then comes back ``count`` times, once
    fewer when it is its key's first row.
    """
    counted = df.groupBy(key, *order).agg(F.count(F.lit(1)).alias("__n"))
    first = counted.groupBy(key).agg(F.min(F.struct(*order)).alias("__first"))
    j = counted.join(first, key)
    is_first = F.lit(True)
    for c in order:
        is_first = is_first & F.col(c).eqNullSafe(F.col(f"__first.{c}"))
    copies = F.col("__n") - F.when(is_first, 1).otherwise(0)
    more = j.select(key, *order, copies.alias("__copies")).where("__copies > 0")
    # Expanded in two levels, so that no array holds all copies of a very frequent row.
    chunk = 10_000
    parts = more.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("__copies") - 1, F.lit(chunk).cast("bigint"))).alias("__from"))
    size = F.least(F.lit(chunk), F.col("__copies") - F.col("__from"))
    return parts.select(key, *order, F.explode(F.sequence(F.lit(1), size.cast("int"))).alias("__c")).drop("__c")


def repeated_patient_ids(spark: SparkSession, root: str) -> DataFrame:
    others = [c for c in PATIENT_COLUMNS if c != "PatientID"]
    return later_occurrences(read_patients(spark, root), "PatientID", others).select(*PATIENT_COLUMNS)


def distinct_physicians(spark: SparkSession, root: str) -> DataFrame:
    return agg.count_distinct(read_doctors(spark, root), "Physician")


# ---------------------------------------------------------------- linear models

REGRESSION_INPUTS = ["TricepsThickness", "PlasmaGlucose", "Age", "SerumInsulin"]


def linear_regression_fit(spark: SparkSession, root: str) -> DataFrame:
    """BMI on four measurements by least squares with intercept; r² from a residual pass."""
    p = read_patients(spark, root)
    fit = linalg.least_squares(p, REGRESSION_INPUTS, ["BMI"])[0]
    res = linalg.residual_stats(p, fit)
    terms = [("intercept", fit.intercept), *zip(fit.inputs, map(float, fit.weights))]
    coef = spark.createDataFrame(terms, "term string, weight double")
    r2 = res.select((1 - F.col("sse") / F.col("sst")).alias("r2"))
    return coef.crossJoin(r2)


MULTI_INPUTS = ["TricepsThickness", "Age", "Pregnancies"]
MULTI_OUTPUTS = ["BMI", "PlasmaGlucose", "SerumInsulin"]


def multi_output_regression(spark: SparkSession, root: str) -> DataFrame:
    """An affine map from three measurements to three others; per output the coefficients and MSE."""
    p = linalg.complete_rows(read_patients(spark, root), [*MULTI_INPUTS, *MULTI_OUTPUTS])
    fits = linalg.least_squares(p, MULTI_INPUTS, MULTI_OUTPUTS)
    rows = []
    for f in fits:
        rows.append((f.output, "intercept", f.intercept))
        rows += [(f.output, t, float(w)) for t, w in zip(f.inputs, f.weights)]
    coef = spark.createDataFrame(rows, "output string, term string, weight double")
    mse = p.select(F.inline(F.array(*[
        F.struct(F.lit(f.output).alias("output"), ((F.col(f.output) - f.predict()) ** 2).alias("e")) for f in fits])))
    mse = mse.groupBy("output").agg(F.avg("e").alias("mse"))
    return coef.join(mse, "output").select("output", "term", "weight", "mse")


def covariance_matrix(spark: SparkSession, root: str) -> DataFrame:
    rows = linalg.complete_rows(read_patients(spark, root), MEASURES)
    return linalg.covariance_long(rows, MEASURES)


def _components(spark: SparkSession, root: str) -> tuple[DataFrame, linalg.Components]:
    p = linalg.complete_rows(read_patients(spark, root), MEASURES)
    return p, linalg.principal_components(p, MEASURES)


def pca_fit(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """First ``k`` principal components of the raw measurements with explained variance."""
    _, pc = _components(spark, root)
    total = float(pc.eigenvalues.sum())
    rows = [(j + 1, [float(v) for v in pc.vectors[j]], float(pc.eigenvalues[j]),
             float(pc.eigenvalues[j] / total) if total else 0.0,
             float((pc.eigenvalues[j] * (pc.n - 1)) ** 0.5)) for j in range(k)]
    return spark.createDataFrame(
        rows, "component int, loadings array<double>, explained_variance double, ratio double, singular_value double")


def pca_project(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Scores of each complete row on the first ``k`` components (centred, raw units)."""
    p, pc = _components(spark, root)
    return p.select("PatientID", F.array(*[pc.score(j) for j in range(k)]).alias("scores"))


def pca_reconstruct(spark: SparkSession, root: str) -> DataFrame:
    """Mean squared reconstruction error from the first k components, for every k."""
    p, pc = _components(spark, root)
    return linalg.reconstruction_errors(p, pc)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_M = ", ".join(MEASURES)
_ALL = ", ".join(PATIENT_COLUMNS)

PATIENT_ROSTER_MERGE_SQL = f"""
SELECT COALESCE(p.PatientID, d.PatientID) AS PatientID, {", ".join("p." + c for c in PATIENT_COLUMNS[1:])}, d.Physician
FROM patients p FULL OUTER JOIN doctors d ON p.PatientID = d.PatientID
"""

PATIENT_DOCTOR_INNER_SQL = """
SELECT p.PatientID, d.Physician, p.PlasmaGlucose, p.Diabetic
FROM patients p JOIN doctors d ON p.PatientID = d.PatientID
"""

PATIENT_VERTICAL_MERGE_SQL = f"""
WITH l AS (SELECT * FROM patients WHERE Age < 40), r AS (SELECT * FROM patients WHERE Age >= 30)
SELECT {", ".join(f"COALESCE(l.{c}, r.{c}) AS {c}" for c in PATIENT_COLUMNS)}
FROM l FULL OUTER JOIN r ON {" AND ".join(f"l.{c} IS NOT DISTINCT FROM r.{c}" for c in PATIENT_COLUMNS)}
"""

PATIENTS_SIDE_BY_SIDE_SQL = f"""
WITH l AS (SELECT PatientID, Diabetic,
             ROW_NUMBER() OVER (ORDER BY {", ".join(c + " ASC NULLS FIRST" for c in PATIENT_COLUMNS)}) - 1 AS pos
           FROM patients),
     r AS (SELECT PatientID AS doctor_id, Physician,
             ROW_NUMBER() OVER (ORDER BY PatientID, Physician) - 1 AS pos FROM doctors)
SELECT COALESCE(l.pos, r.pos) AS pos, l.PatientID, l.Diabetic, r.doctor_id, r.Physician
FROM l FULL OUTER JOIN r ON l.pos = r.pos
"""


def _scaling_sql(suffix: str, expr: str) -> str:
    stats = ", ".join(f"MIN({c}) AS {c}_lo, MAX({c}) AS {c}_hi, AVG({c}) AS {c}_mu, STDDEV_POP({c}) AS {c}_sd"
                      for c in MEASURES)
    cols = ", ".join(expr.format(c=c) + f" AS {c}{suffix}" for c in MEASURES)
    return f"WITH s AS (SELECT {stats} FROM patients)\nSELECT PatientID, {cols}, Diabetic FROM patients, s"


PATIENT_MINMAX_SCALING_SQL = _scaling_sql(
    "_norm", "CASE WHEN {c}_hi = {c}_lo THEN 0.0 ELSE ({c} - {c}_lo) / ({c}_hi - {c}_lo) END")
PATIENT_ZSCORE_SCALING_SQL = _scaling_sql(
    "_z", "CASE WHEN {c}_sd = 0 THEN 0.0 ELSE ({c} - {c}_mu) / {c}_sd END")
PATIENT_MIDRANGE_SCALING_SQL = _scaling_sql(
    "_mid", "CASE WHEN {c}_hi = {c}_lo THEN 0.0 ELSE ({c} - ({c}_hi + {c}_lo) / 2.0) / ({c}_hi - {c}_lo) END")
PHYSICIAN_ONE_HOT_SQL = """
WITH c AS (SELECT list_sort(list(DISTINCT Physician)) AS cats FROM doctors)
SELECT PatientID, Physician, CAST(list_transform(cats, lambda x: CASE WHEN x = Physician THEN 1 ELSE 0 END) AS INTEGER[]) AS onehot
FROM doctors, c
"""

POLYNOMIAL_FEATURES_SQL = "SELECT PatientID, [{}]::DOUBLE[] AS features, Diabetic FROM patients".format(
    ", ".join(" * ".join(f"CAST({MEASURES[i]} AS DOUBLE)" for i in idx) for idx in feat.monomial_indices(8, 3)))


def _feature_sql() -> str:
    src = ", ".join(f"LOG10({c}) AS {c}" if c in LOG_INPUTS else f"CAST({c} AS DOUBLE) AS {c}" for c in MEASURES)
    complete = " AND ".join(f"{c} IS NOT NULL" for c in MEASURES)
    stats = ", ".join(f"MIN({c}) AS {c}_lo, MAX({c}) AS {c}_hi, AVG({c}) AS {c}_mu, STDDEV_POP({c}) AS {c}_sd"
                      for c in MEASURES)
    parts = []
    for c, kind in FEATURE_PLAN:
        if kind == "minmax":
            parts.append(f"CASE WHEN {c}_hi = {c}_lo THEN 0.0 ELSE ({c} - {c}_lo) / ({c}_hi - {c}_lo) END")
        else:
            parts.append(f"CASE WHEN {c}_sd = 0 THEN 0.0 ELSE ({c} - {c}_mu) / {c}_sd END")
    return (f"WITH r AS (SELECT PatientID, Diabetic, {src} FROM patients WHERE {complete}),\n"
            f"s AS (SELECT {stats} FROM r)\n"
            f"SELECT PatientID, [{', '.join(parts)}] AS features, Diabetic AS label FROM r, s")


PATIENT_FEATURE_VECTORS_SQL = _feature_sql()

PATIENT_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG({c}) AS mean, STDDEV_SAMP({c}) AS std, "
    f"VAR_POP({c}) AS var_pop, CAST(MIN({c}) AS DOUBLE) AS min, QUANTILE_CONT({c}, 0.25) AS q25, "
    f"QUANTILE_CONT({c}, 0.5) AS q50, QUANTILE_CONT({c}, 0.75) AS q75, CAST(MAX({c}) AS DOUBLE) AS max FROM patients"
    for c in [*MEASURES, LABEL])

GLUCOSE_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(PlasmaGlucose AS DOUBLE) AS x FROM patients WHERE PlasmaGlucose IS NOT NULL),
s AS (SELECT MIN(x) AS lo, MAX(x) AS hi, COUNT(*) AS total, (MAX(x) - MIN(x)) / 20.0 AS w FROM v),
b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(20)),
e AS (SELECT bin, lo + bin * w AS lower, lo + (bin + 1) * w AS upper, total, w FROM b, s)
SELECT e.bin, e.lower, e.upper, COUNT(v.x) AS n, COUNT(v.x) / (e.total * e.w) AS density
FROM e LEFT JOIN v ON v.x >= e.lower AND (v.x < e.upper OR (e.bin = 19 AND v.x <= e.upper))
GROUP BY e.bin, e.lower, e.upper, e.total, e.w
"""

REPEATED_PATIENT_IDS_SQL = f"""
SELECT {_ALL} FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY PatientID ORDER BY
    {", ".join(c + " ASC NULLS FIRST" for c in PATIENT_COLUMNS[1:])}) AS rn FROM patients)
WHERE rn > 1
"""

DISTINCT_PHYSICIANS_SQL = "SELECT COUNT(*) AS n FROM (SELECT DISTINCT Physician FROM doctors)"

COVARIANCE_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS row_name, '{b}' AS col_name, AVG({a}) AS mean, COVAR_SAMP({a}, {b}) AS covariance "
    f"FROM patients WHERE {' AND '.join(c + ' IS NOT NULL' for c in MEASURES)}"
    for a in MEASURES for b in MEASURES)
