"""A documents table made ready for training, in five stages.

Each stage takes (spark, documents, folder of tables) and returns documents with the same columns; the last one
adds the number of the copy. ``run`` writes every stage to the shared folder and reads it back, so a lost
executor never costs more than the stage at hand.

Nulls, empty texts and empty tables pass through every stage, except that the first one drops texts without a letter.
Different texts that share a ``doc_id``, and texts without one, are documents of their own; equal rows count as copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.benchmark_leaks import benchmark_leaks
from lakeworks.llm.languages import UNKNOWN, fit, held_out, predict
from lakeworks.llm.mixing import mixed, numbered_copies
from lakeworks.llm.near_duplicates import near_duplicates
from lakeworks.llm.repeated_bytes import texts_without_repeats
from lakeworks.llm.storage import stored, with_versions


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a letter and fills in missing languages, if any document has one to learn from."""
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    found = predict(docs.where(F.col("text").rlike(r"\p{L}")), model)
    return found.select(*[(F.coalesce("row.lang", F.nullif("lang_pred", F.lit(UNKNOWN))) if c == "lang" else F.col("row").getField(c)).alias(c) for c in docs.columns])


def _keyed(docs: DataFrame) -> DataFrame:
    """Each document as ``row``, with its ``text`` and a number of its own as ``doc_id``: the given one if no other text has it."""
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["doc_id"].alias("doc_id"), docs["text"].alias("text"))
    named = with_versions(whole.where("doc_id IS NOT NULL"))
    own = F.xxhash64("doc_id", "text")
    return named.select("row", F.when(F.col("version") == 0, F.col("doc_id")).otherwise(own).alias("doc_id"), "text").union(
        whole.where("doc_id IS NULL").select("row", own.alias("doc_id"), "text"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of every group of near duplicates, at a similarity of 0.8."""
    keyed = _keyed(docs)
    kept = near_duplicates(keyed.select("doc_id", "text"), 80).where("kept").select("doc_id").distinct()
    return keyed.select("doc_id", "row").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("row.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts byte strings of 200 or more that occur more than once; characters cut in half go as well."""
    found = texts_without_repeats(docs, docs.columns)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark table, also with other numbers, names or units."""
    keyed = _keyed(docs)
    leaks = benchmark_leaks(keyed.select("doc_id", "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return keyed.select("doc_id", "row").join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select("row.*")


def training_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replicates and shuffles documents so that small sources weigh more than their size."""
    return numbered_copies(mixed(docs))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("benchmark", without_benchmark_items),
    ("mixture", training_mixture),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
