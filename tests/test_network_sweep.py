"""Networks trained side by side equal networks trained alone, and reach the quality of a logistic regression."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from lakeworks.plans.models import saved, train_relu_network, with_split
from lakeworks.plans.network_sweep import network_settings_sweep, sweep_networks
from lakeworks.plans.patients import feature_vectors, read_patients


def test_side_by_side_equals_alone(spark, sf):
    data = with_split(feature_vectors(read_patients(spark, sf)))
    both = sweep_networks(data, [(1, 5, 0.01), (2, 7, 0.003)], steps=4, seed=3).collect()
    for row, hidden in zip(both, ([5], [7, 7])):
        alone = train_relu_network(data.select("split", "features", "label"), hidden, 4, lr=row.rate, seed=3)
        assert np.allclose(alone[-1][1:], (row.loss_end, row.test_loss), rtol=1e-9)


def test_sweep_in_32_bits_follows_64_bits(spark):
    rng = np.random.default_rng(4)
    rows = [(rng.random(3).tolist(), int(rng.random() < 0.5), "train" if i % 4 else "test") for i in range(120)]
    data = spark.createDataFrame(rows, "features array<double>, label int, split string")
    short, full = ([row[:7] for row in sweep_networks(data, [(1, 6, 0.01), (2, 5, 0.01)], 5, precision=p).collect()] for p in (np.float32, np.float64))
    assert short != full and np.allclose(short, full, rtol=1e-5)


def test_settings_of_the_sweep(spark, data_root, tmp_path):
    found = network_settings_sweep(spark, f"{data_root}/sf0.1").collect()
    assert {(r.depth, r.width): r.n_parameters for r in found} == {(1, 12): 121, (1, 100): 1001, (2, 12): 277, (2, 100): 11101}
    assert len(found) == 8 and all(r.loss_end < r.loss_start and 0 < r.test_f1 < 1 for r in found)
    data = with_split(feature_vectors(read_patients(spark, f"{data_root}/sf0.1"))).withColumn("x", array_to_vector("features"))
    fitted = saved(LogisticRegression(featuresCol="x").fit(data.where("split = 'train'")), str(tmp_path / "model")).transform(data.where("split = 'test'"))
    p = vector_to_array("probability")[F.col("label").cast("int")]
    assert min(r.test_loss for r in found) <= fitted.agg(F.avg(-F.log(p))).first()[0] + 0.01


@pytest.mark.parametrize("rows", [[], [([1.0, 2.0], 1, "train")], [([1.0, 2.0], 0, "test")]])
def test_hardly_any_rows(spark, rows):
    data = spark.createDataFrame(rows, "features array<double>, label int, split string")
    assert sweep_networks(data, [(1, 3, 0.1)], steps=2).count() == min(len(rows), 1)
