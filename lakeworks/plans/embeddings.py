"""Embedding vectors: how many dimensions they really need."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from lakeworks.operators.linalg import components_of, vector_moments

SIZE = 64
SCHEMA = "component int, loadings array<double>, explained_variance double, ratio double, cumulative double"


def embedding_components(spark: SparkSession, root: str, size: int = SIZE) -> DataFrame:
    """The principal components of all vectors of ``size`` finite numbers, largest variance first.

    ``ratio`` is a component's share of the whole variance and ``cumulative`` that of all components up to it, both 0
    if all vectors are equal. With fewer than two vectors there is no variance and no row.
    """
    found = components_of(vector_moments(spark.read.parquet(f"{root}/embeddings.parquet"), "embedding", size))
    if found.n < 2:
        return spark.createDataFrame([], SCHEMA)
    ratios = found.eigenvalues / (found.eigenvalues.sum() or 1.0)
    columns = found.vectors.tolist(), found.eigenvalues.tolist(), ratios.tolist(), np.cumsum(ratios).tolist()
    return spark.createDataFrame([(k, *row) for k, row in enumerate(zip(*columns), start=1)], SCHEMA)
