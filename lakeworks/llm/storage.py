"""Intermediate tables in the folder that all executors share.

A table written there cuts the lineage: losing an executor afterwards costs no recomputation. Reading it
back also gives Spark its true size, so joins are broadcast only when the table really is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder below the shared one and returns the table read back."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_versions(docs: DataFrame) -> DataFrame:
    """Adds ``version``: 0, or a number from 1 for each different text where rows with different texts share a ``doc_id``.

    With ``doc_id`` it names a text in as few bytes as possible; rows that repeat a text under one id stay equal.
    """
    ids = docs.select("doc_id", F.xxhash64("text").alias("digest"))
    shared = stored(ids.groupBy("doc_id").agg(F.min("digest").alias("low"), F.max("digest").alias("high")).where("low != high").select("doc_id"), "shared-ids")
    if shared.isEmpty():
        return docs.withColumn("version", F.lit(0))
    texts = ids.join(shared, ids.doc_id.eqNullSafe(shared.doc_id), "left_semi").distinct()
    number = F.row_number().over(Window.partitionBy("doc_id").orderBy("digest"))
    numbers = stored(texts.select(F.col("doc_id").alias("of"), F.col("digest").alias("own"), number.alias("version")), "text-versions")
    found = docs.join(numbers, F.col("doc_id").eqNullSafe(F.col("of")) & (F.xxhash64("text") == F.col("own")), "left")
    return found.withColumn("version", F.coalesce("version", F.lit(0))).drop("of", "own")
