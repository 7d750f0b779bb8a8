"""Diabetes classifiers: logistic regression, a sigmoid network, a linear SVM, a degree sweep and a
deep ReLU network trained by full-batch steps.

Every model is fitted on the train side of the patient-id split and evaluated on both sides.
Scalers and categories are fitted on the train rows only (a one-row statistics frame broadcast to
every task). MLlib trains the logistic and SVM models with distributed gradient
aggregation. The sigmoid network and the degree sweep sum losses and gradients in NumPy tasks. The deep ReLU network is trained the same way by hand: every step broadcasts the
weights, each task computes the gradient of its rows with NumPy, the per-task gradients are summed
in Spark block by block, and the driver applies the update to the (fixed-size) weights.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import pairwise
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Model, Pipeline
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import features as feat
from lakeworks.operators import linalg, training
from lakeworks.operators.relational import mesh_grid
from lakeworks.plans.patients import LABEL, MEASURES, feature_vectors, patient_roster_merge, read_patients
from lakeworks.session import run_dir

TEST_FRACTION = 0.3
SPLIT_SEED = 42
SEED = 11


def with_split(df: DataFrame) -> DataFrame:
    """``split`` = train/test from the seeded hash of the patient id (as the split query)."""
    return feat.split_by_key(df, "PatientID", TEST_FRACTION, SPLIT_SEED)


def minmax_from_train(df: DataFrame, cols: Sequence[str], suffix: str = "_s") -> DataFrame:
    """Adds ``{c}{suffix}`` = (x − min)/(max − min) with min and max of the train rows only."""
    stats = feat.column_stats(df.where(F.col("split") == "train"), cols)
    j = df.crossJoin(F.broadcast(stats))
    return j.select(*df.columns, *[feat._scaled(c, "minmax").alias(f"{c}{suffix}") for c in cols])


def prediction_scores(scored: DataFrame, score: str = "p1", label: str = "label", **more: Column) -> DataFrame:
    """Per split: n, confusion counts and accuracy, precision, recall, F1 of class 1 at ``score > 0.5``.

    ``more`` names further aggregates to compute in the same pass.
    """
    pred = F.col(score) > 0.5
    pos = F.col(label) == 1

    def flag(c: Column) -> Column:
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    counts = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), flag(~pred & ~pos).alias("tn"), flag(pred & ~pos).alias("fp"),
        flag(~pred & pos).alias("fn"), flag(pred & pos).alias("tp"),
        *[c.alias(name) for name, c in more.items()])
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b == 0, None).otherwise(a.cast("double") / b)

    return counts.select(
        "split", "n", "tn", "fp", "fn", "tp",
        ratio(tp + tn, F.col("n")).alias("accuracy"), ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"), ratio(2 * tp, 2 * tp + fp + fn).alias("f1"), *more)


def _p1(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


# ---------------------------------------------------------------- logistic regression with physician


def logistic_inputs(spark: SparkSession, root: str) -> DataFrame:
    rows = linalg.complete_rows(patient_roster_merge(spark, root).where(F.col(LABEL).isNotNull()), MEASURES)
    return minmax_from_train(with_split(rows), MEASURES)


def warn_unless_converged(iterations: int, limit: int, what: str) -> None:
    """Training that stops at the iteration limit has not reached its tolerance; that must not pass unseen."""
    if iterations >= limit:
        warnings.warn(f"{what} stopped after {iterations} iterations before reaching its tolerance", stacklevel=2)


def saved(model: Model, path: str) -> Model:
    """Saves a fitted model and returns the one read back, which can score rows in any session.

    A model fresh from training holds its training summary, and with it the session. Spark sends the model to every task,
    which fails as soon as anything in the session was observed while it was written.
    """
    model.write().overwrite().save(path)
    return type(model).load(path)


def logistic_pipeline() -> Pipeline:
    """Physician one-hot over train values (unknown or null → all zeros), scaled measures, logistic."""
    indexer = StringIndexer(inputCol="Physician", outputCol="__phys_idx", handleInvalid="keep",
                            stringOrderType="alphabetAsc")
    # The indexer gives unknown and null names the extra last index; dropping the last category
    # turns those into all zeros.
    onehot = OneHotEncoder(inputCols=["__phys_idx"], outputCols=["__phys"], dropLast=True)
    assemble = VectorAssembler(inputCols=[f"{c}_s" for c in MEASURES] + ["__phys"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0, maxIter=200, tol=1e-8)
    return Pipeline(stages=[indexer, onehot, assemble, lr])


def diabetes_logistic_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    data = logistic_inputs(spark, root).withColumn("label", F.col(LABEL).cast("double")).cache()
    fitted = logistic_pipeline().fit(data.where(F.col("split") == "train"))
    model = saved(fitted, f"{out or run_dir(spark, 'logistic_model')}/model")
    scored = model.transform(data).select("split", "label", _p1().alias("p1"))
    return prediction_scores(scored)


# ---------------------------------------------------------------- sigmoid network on feature vectors


def sigmoid_layers(weights: np.ndarray, layers: Sequence[int], precision: type = np.float64) -> list[np.ndarray]:
    """The weights of each layer, with its biases as their last row."""
    sizes = [(a + 1) * b for a, b in pairwise(layers)]
    return [part.reshape(-1, b).astype(precision) for part, b in zip(np.split(weights, np.cumsum(sizes)[:-1]), layers[1:])]


def sigmoid_margins(params: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """By how much the output of class 1 exceeds that of class 0, and the inputs of every layer."""
    inputs = [x]
    for w in params:
        z = inputs[-1] @ w[:-1]
        z += w[-1]
        inputs.append(z if w is params[-1] else _sigmoid(z))
    out = inputs.pop()
    return out[:, 1] - out[:, 0], inputs


def sigmoid_sums(params: list[np.ndarray], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The number of rows, their cross-entropy and its gradient for all weights."""
    margin, inputs = sigmoid_margins(params, x)
    slope = _sigmoid(margin) - y
    delta, parts = np.column_stack([-slope, slope]), []
    for w, h in zip(reversed(params), reversed(inputs)):
        parts += [delta.sum(axis=0), (h.T @ delta).ravel()]
        if h is not x:
            delta = delta @ w[:-1].T
            delta *= h
            delta *= 1 - h
    return np.concatenate([[len(x), np.sum(np.logaddexp(0, margin) - y * margin, dtype=np.float64)], *reversed(parts)])


def fit_sigmoid_network(data: DataFrame, layers: Sequence[int], precision: type = np.float64) -> tuple[np.ndarray, int]:
    """Weights of a network with sigmoid units and a two-class output, fitted to the train rows, and the steps it took.

    Tasks compute batches of rows in ``precision``; sums over batches and the weights are always 64-bit.
    """
    rng = np.random.default_rng(SEED)
    start = np.concatenate([rng.uniform(-2.4 / a, 2.4 / a, (a + 1) * b) for a, b in pairwise(layers)])
    blocks = training.packed_rows(data.where(F.col("split") == "train"), precision)

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        params = sigmoid_layers(weights, layers, precision)
        sums = np.zeros(len(start) + 2) + training.total(blocks, lambda x, y, test: sigmoid_sums(params, x, y))
        return sums[1] / max(sums[0], 1), sums[2:] / max(sums[0], 1)

    try:
        return training.minimised(loss, start, 1e-5, NETWORK_ITERATIONS)
    finally:
        blocks.unpersist()


def diabetes_mlp_model(spark: SparkSession, root: str) -> DataFrame:
    data = with_split(feature_vectors(read_patients(spark, root))).select("split", "label", "features").cache()
    layers = [8, 100, 100, 2]
    weights, steps = fit_sigmoid_network(data, layers, np.float32)
    warn_unless_converged(steps, NETWORK_ITERATIONS, "the sigmoid network")
    params = sigmoid_layers(weights, layers)
    scored = with_probability(data.withColumn("label", F.col("label").cast("double")), lambda x: _sigmoid(sigmoid_margins(params, x)[0]))
    return prediction_scores(scored).select("split", "n", "accuracy", "precision", "recall", "f1")


# ---------------------------------------------------------------- linear SVM


def diabetes_linear_svm(spark: SparkSession, root: str) -> DataFrame:
    """Soft margin with C = 1: MLlib minimises mean hinge + regParam/2·‖w‖², so regParam = 1/(C·n)."""
    rows = minmax_from_train(with_split(linalg.complete_rows(read_patients(spark, root), MEASURES)), MEASURES)
    data = (VectorAssembler(inputCols=[f"{c}_s" for c in MEASURES], outputCol="features").transform(rows)
            .withColumn("label", F.col(LABEL).cast("double")).cache())
    train = data.where(F.col("split") == "train")
    n_train = train.count()
    svm = LinearSVC(regParam=1.0 / max(n_train, 1), maxIter=500, tol=1e-8, standardization=False)
    model = saved(svm.fit(train), run_dir(spark, "linear_svm"))
    scored = model.transform(data).select(
        "split", "label", vector_to_array("rawPrediction")[1].alias("f"))
    y = F.when(F.col("label") == 1, 1.0).otherwise(-1.0)
    margins = scored.groupBy("split").agg(F.sum(F.when(y * F.col("f") <= 1, 1).otherwise(0)).cast("bigint")
                                          .alias("on_margin"))
    # Class +1 when the decision value is positive: score f against threshold 0 via f + 0.5 > 0.5.
    s = prediction_scores(scored.withColumn("p1", F.col("f") + 0.5))
    return s.join(margins, "split").select("split", "n", "accuracy", "precision", "recall", "f1", "on_margin")


def svm_decision_boundary(spark: SparkSession, root: str, step: float = 0.2) -> DataFrame:
    """Fits a linear SVM (C = 1) on glucose and BMI and finds, per mesh line of equal glucose, the lowest BMI
    on the diabetic side; null where the whole line is on the other side.

    The mesh spans the observed ranges in steps of ``step``; its size depends on them, not on the number of rows.
    """
    inputs = ["PlasmaGlucose", "BMI"]
    rows = linalg.complete_rows(read_patients(spark, root), inputs).where(F.col(LABEL).isNotNull())
    s = rows.agg(F.count(F.lit(1)).alias("n"), *[f(c).cast("double").alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in inputs]).first()
    low, high = ([s[f"{side}_{c}"] for c in inputs] for side in ("min", "max"))
    scaled = [(F.col(c) - lo) / ((hi - lo) or 1.0) for c, lo, hi in zip(inputs, low, high)]
    train = rows.select(array_to_vector(F.array(*scaled)).alias("features"), F.col(LABEL).cast("double").alias("label")).persist()
    try:
        model = LinearSVC(regParam=1.0 / s["n"], maxIter=500, tol=1e-7, standardization=False).fit(train)
    finally:
        train.unpersist()
    lines, points = (int((hi - lo) / step + 1e-6) + 1 for lo, hi in zip(low, high))
    mesh = mesh_grid(spark, {"line": (0, lines - 1, lines), "point": (0, points - 1, points)}).select(
        F.round("line").cast("bigint").alias("line"), *[(F.lit(lo) + step * F.col(i)).alias(c) for c, i, lo in zip(inputs, ("line", "point"), low)])
    value = sum((F.lit(float(w)) * x for w, x in zip(model.coefficients, scaled)), F.lit(float(model.intercept)))
    return mesh.groupBy("line").agg(F.min(inputs[0]).alias("glucose"), F.min(F.when(value > 0, F.col(inputs[1]))).alias("bmi"))


# ---------------------------------------------------------------- polynomial degree sweep


def sweep_inputs(spark: SparkSession, root: str) -> DataFrame:
    rows = linalg.complete_rows(read_patients(spark, root), MEASURES)
    return minmax_from_train(with_split(rows), MEASURES).withColumn("label", F.col(LABEL).cast("double"))


def mean_cross_entropy(scored: DataFrame, eps: float = 1e-15) -> Column:
    q = F.least(F.greatest(F.col("p1"), F.lit(eps)), F.lit(1 - eps))
    return -F.avg(F.col("label") * F.log(q) + (1 - F.col("label")) * F.log(1 - q))


class Polynomial:
    """A polynomial of all inputs. Its terms are products of two factors, so that blocks of rows take matrix products
    of two short lists of monomials and never the long one."""

    def __init__(self, n_inputs: int, degree: int, weights: np.ndarray):
        self.low, self.high, self.places = feat.monomial_factors(n_inputs, degree)
        self.table = np.zeros((comb(n_inputs + self.low, self.low), comb(n_inputs + self.high, self.high)))
        self.table.flat[self.places] = weights

    def values(self, x: np.ndarray) -> np.ndarray:
        return np.sum(feat.monomials(x, self.low) * (self.table @ feat.monomials(x, self.high)), axis=0)

    def logistic_sums(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """The cross-entropy of the rows and its gradient for each pair of factors."""
        low, high = feat.monomials(x, self.low), feat.monomials(x, self.high)
        z = np.sum(low * (self.table @ high), axis=0)
        return np.append(np.sum(np.logaddexp(0.0, z) - y * z), (low * (_sigmoid(z) - y)) @ high.T)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * z)


def fit_monomials(blocks: RDD, products: np.ndarray, degree: int, start: np.ndarray) -> tuple[np.ndarray, int]:
    """Weights of an unpenalised logistic regression on all monomials up to ``degree``, and the steps it took.

    Monomials of inputs between 0 and 1 are nearly dependent, which takes descent hundreds of steps. So it runs on
    independent combinations of them, found from the ``products`` of all pairs, summed over the train rows.
    """
    size, rows = comb(len(MEASURES) + degree, degree), max(products[0, 0], 1.0)
    curvature = products[:size, :size] / (4 * rows)  # the loss curves no more than this anywhere
    root = np.linalg.cholesky(curvature + 1e-12 * np.trace(curvature) * np.eye(size))
    back = np.linalg.inv(root)

    def loss(combined: np.ndarray) -> tuple[float, np.ndarray]:
        terms = Polynomial(len(MEASURES), degree, combined @ back)
        sums = training.total(blocks, lambda x, y, test: None if test else terms.logistic_sums(x, y), TERMS_AT_ONCE) / rows
        return sums[0], back @ sums[1:][terms.places]

    found, steps = training.minimised(loss, np.pad(start, (0, size - len(start))) @ root, 1e-6, SWEEP_ITERATIONS)
    return found @ back, steps


def with_probability(data: DataFrame, probability: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``split``, ``label`` and ``p1``, which ``probability`` finds for a block of ``features``."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                p1 = np.concatenate([probability(x[i:i + training.ROWS_AT_ONCE]) for i in range(0, len(x), training.ROWS_AT_ONCE)])
                yield pa.RecordBatch.from_arrays([batch.column("split"), batch.column("label"), pa.array(p1, pa.float64())], names=["split", "label", "p1"])

    return data.select("split", "label", "features").mapInArrow(score, "split string, label double, p1 double")


def diabetes_model_sweep(spark: SparkSession, root: str, degrees: Sequence[int] = (1, 2, 3, 4, 5)) -> DataFrame:
    """Monomials of degree 1 … d of the scaled measures (the same set of terms as the polynomial features query
    in another order), then an unpenalised logistic fit per degree, which starts from the fit before it.

    Tasks expand the rows anew in every pass, as all terms of all rows take over a hundred times the room of the measures.
    """
    base = sweep_inputs(spark, root).select("split", "label", F.array(*[f"{c}_s" for c in MEASURES]).alias("features")).cache()
    blocks, top = training.packed_rows(base), max(degrees)
    results, weights = [], np.zeros(1)
    try:
        def products(x: np.ndarray, y: np.ndarray, test: bool) -> np.ndarray | None:
            terms = None if test else feat.monomials(x, top)
            return None if test else terms @ terms.T

        pairs = training.total(blocks, products, depth=2)
        for d in sorted(degrees):
            weights, steps = fit_monomials(blocks, pairs, d, weights)
            warn_unless_converged(steps, SWEEP_ITERATIONS, f"the fit of degree {d}")
            scored = with_probability(base, lambda x, fit=Polynomial(len(MEASURES), d, weights): _sigmoid(fit.values(x)))
            per_split = prediction_scores(scored, loss=mean_cross_entropy(scored))
            results.append(per_split.agg(
                F.lit(d).cast("int").alias("degree"), F.lit(comb(8 + d, d) - 1).cast("bigint").alias("n_features"),
                F.max(F.when(F.col("split") == "train", F.col("loss"))).alias("train_loss"),
                F.max(F.when(F.col("split") == "test", F.col("f1"))).alias("test_f1")))
    finally:
        blocks.unpersist()
    return reduce(DataFrame.unionByName, results)


# ---------------------------------------------------------------- deep ReLU network, full-batch steps

# Training ends at its tolerance or at these limits; reaching a limit gives a warning.
NETWORK_ITERATIONS, SWEEP_ITERATIONS = 500, 300
GRAD_BLOCK = 1 << 16
TERMS_AT_ONCE = 1 << 9  # rows whose monomials stay in the processor's cache
ROWS_AT_ONCE = 1 << 11  # their activations stay in the processor's cache


def init_relu_network(sizes: Sequence[int], seed: int) -> list[np.ndarray]:
    """He-initialised weights and zero biases, flattened layer by layer as [W1, b1, W2, b2, …]."""
    rng = np.random.default_rng(seed)
    params = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        params.append(rng.normal(0.0, np.sqrt(2.0 / a), size=(a, b)))
        params.append(np.zeros(b))
    return params


def _forward_backward(params: list[np.ndarray], x: np.ndarray, y: np.ndarray, want_grad: bool):
    """Summed cross-entropy of the rows and, if asked, its gradient (ReLU hidden, sigmoid output)."""
    acts = [x]
    h = x
    n_layers = len(params) // 2
    for i in range(n_layers):
        h = h @ params[2 * i]
        h += params[2 * i + 1]
        if i < n_layers - 1:
            np.maximum(h, 0.0, out=h)
        acts.append(h)
    logit = acts[-1][:, 0]
    loss = float(np.sum(np.logaddexp(0.0, logit) - y * logit, dtype=np.float64))
    if not want_grad:
        return loss, None
    grads = [None] * len(params)
    delta = (1.0 / (1.0 + np.exp(-logit)) - y)[:, None]
    for i in reversed(range(n_layers)):
        grads[2 * i] = acts[i].T @ delta
        grads[2 * i + 1] = delta.sum(axis=0)
        if i:
            delta = delta @ params[2 * i].T
            delta *= acts[i] > 0
    return loss, grads


def _step_pass(params_b, n_params: int, precision: type):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        params = [p.astype(precision) for p in params_b.value]
        total = np.zeros(n_params)
        loss = {"train": 0.0, "test": 0.0}
        count = {"train": 0, "test": 0}
        for b in batches:
            for side in ("train", "test"):
                part = b[b["split"] == side]
                if not len(part):
                    continue
                x = np.stack(part["features"].to_numpy()).astype(precision)
                y = part["label"].to_numpy(dtype=precision)
                for i in range(0, len(x), ROWS_AT_ONCE):
                    lsum, g = _forward_backward(params, x[i:i + ROWS_AT_ONCE], y[i:i + ROWS_AT_ONCE], side == "train")
                    loss[side] += lsum
                    if g is not None:
                        total += np.concatenate([a.ravel() for a in g])
                count[side] += len(part)
        blocks = range(0, n_params, GRAD_BLOCK)
        yield pd.DataFrame({
            "block": list(range(len(blocks))) + [-1, -2],
            "values": [total[s:s + GRAD_BLOCK] for s in blocks]
            + [np.array([loss["train"], count["train"]]), np.array([loss["test"], count["test"]])],
        })
    return run


def train_relu_network(data: DataFrame, hidden: Sequence[int], steps: int, lr: float = 1e-3,
                       seed: int = SEED, precision: type = np.float64) -> list[tuple[int, float, float]]:
    """Full-batch Adam steps; returns (step, train_loss, valid_loss) after every step.

    Each Spark pass evaluates both losses at the current weights and the train gradient, so pass
    k + 1 reports the losses after step k. Gradients are summed per block of ``GRAD_BLOCK`` weights
    (one row per task and block) as they arrive, so memory does not grow with the number of tasks.
    Tasks compute each batch of rows in ``precision``; sums over batches and the weights are always 64-bit.
    """
    spark = data.sparkSession
    n_in = len(data.select("features").first()[0])
    params = init_relu_network([n_in, *hidden, 1], seed)
    shapes = [p.shape for p in params]
    n_params = sum(p.size for p in params)
    m = np.zeros(n_params)
    v = np.zeros(n_params)
    b1, b2, eps = 0.9, 0.999, 1e-8
    history = []
    for k in range(steps + 1):
        pb = spark.sparkContext.broadcast(params)
        parts = data.mapInPandas(_step_pass(pb, n_params, precision), "block int, values array<double>")
        summed = parts.groupBy("block").agg(Summarizer.sum(array_to_vector("values")).alias("values"))
        rows = {r["block"]: r["values"].toArray() for r in summed.collect()}
        pb.unpersist()
        tr, va = rows[-1], rows[-2]
        if k:
            history.append((k, tr[0] / max(tr[1], 1), va[0] / max(va[1], 1)))
        if k == steps:
            break
        grad = np.concatenate([rows[i] for i in range(len(rows) - 2)]) / max(tr[1], 1)
        m = b1 * m + (1 - b1) * grad
        v = b2 * v + (1 - b2) * grad * grad
        mh = m / (1 - b1 ** (k + 1))
        vh = v / (1 - b2 ** (k + 1))
        flat = np.concatenate([p.ravel() for p in params]) - lr * mh / (np.sqrt(vh) + eps)
        params, off = [], 0
        for s in shapes:
            size = int(np.prod(s))
            params.append(flat[off:off + size].reshape(s))
            off += size
    return history


def diabetes_relu_network(spark: SparkSession, root: str, steps: int = 30) -> DataFrame:
    v = with_split(feature_vectors(read_patients(spark, root))).select("split", "features", "label")
    # Every step passes over all rows; spread them over at least one task per core once, then reuse.
    n = max(spark.sparkContext.defaultParallelism, v.rdd.getNumPartitions())
    v = v.repartition(n).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        hist = train_relu_network(v, [250] * 6, steps, precision=np.float32)
    finally:
        v.unpersist()
    rows = [(int(s), float(a), float(b)) for s, a, b in hist]
    return spark.createDataFrame(rows, "step int, train_loss double, valid_loss double")
