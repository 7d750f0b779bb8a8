"""Mixing of sources to target weights by Poisson replication.

Each source has a mean repetition rate: its target share of the mixture over its share of the corpus. A
document's number of copies is the Poisson quantile, at that mean, of a uniform value hashed from the seed and
the document, so a rerun gives the same mixture. Copies are then dealt over all partitions and ordered by
another hash, which shuffles the mixture globally. Only one row per source is ever joined to the documents.

Defined results: null is a source of its own. Without given weights, sources are tempered: a share s of the
corpus becomes proportional to s ** ``temper``. With given weights, sources that they do not name are left out.
Sizes are characters of text; null texts count as empty, and if a source has no text at all its rate is 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.storage import stored

TEMPER = 0.7
SEED = 17


def _poisson_steps(rate: Column) -> Column:
    """The Poisson distribution function at 0, 1, 2 ..., until what is left is below the precision of a double."""
    last = (rate + 12 * F.sqrt(rate) + 25).cast("int")
    first = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(rate / k)
        return F.struct(log.alias("log"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + F.exp(log))).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), last), first, add)["sums"]


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, temper: float = TEMPER) -> DataFrame:
    """One row per source: its size, its mean repetition rate and the steps of that Poisson distribution."""
    sizes = stored(docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("size")), "mix-sizes")
    if weights is None:
        target = F.pow(F.col("size").cast("double"), F.lit(temper))
    else:
        target = F.lit(0.0)
        for source, weight in weights.items():
            target = F.when(F.col("source").eqNullSafe(F.lit(source)), F.lit(float(weight))).otherwise(target)
    total = sizes.select(F.sum("size").alias("size"), F.sum(F.when(F.col("size") > 0, target)).alias("target")).first()
    rate = F.when((F.col("size") > 0) & F.lit(bool(total.target)), target / F.lit(total.target or 1.0) * F.lit(float(total["size"] or 0)) / F.col("size"))
    rate = F.coalesce(rate, F.lit(1.0) if weights is None else F.when(target > 0, 1.0).otherwise(0.0))
    return stored(sizes.select("source", "size", rate.alias("rate")).select(
        "*", F.when(F.col("rate") > 0, _poisson_steps(F.col("rate"))).alias("steps")), "mix-rates")


def mixed(docs: DataFrame, weights: dict[str, float] | None = None, temper: float = TEMPER, seed: int = SEED) -> DataFrame:
    """Replicates and shuffles documents so that sources reach their target weights.

    Takes ``doc_id``, ``text``, ``source`` and any other columns; returns ``row`` (a struct of them) and ``copy``
    (1, 2, ...) in the order of training.
    """
    rates = repetition_rates(docs, weights, temper).select(F.col("source").alias("of"), "steps").where("steps IS NOT NULL")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row.doc_id", "row.text"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    counted = rows.join(rates, F.col("row.source").eqNullSafe(F.col("of"))).select(
        "row", F.size(F.filter("steps", lambda step: step < uniform)).alias("copies"))
    copies = counted.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), "row.doc_id", "copy", "row.text")
    return copies.withColumn("place", place).repartition("place").sortWithinPartitions("place").drop("place")


def numbered_copies(copies: DataFrame) -> DataFrame:
    """The documents of a mixture with the number of each copy; a column of theirs named ``copy_number`` is replaced."""
    columns = [c for c in copies.schema["row"].dataType.names if c != "copy_number"]
    return copies.select(*[F.col("row").getField(c).alias(c) for c in columns], F.col("copy").alias("copy_number"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table as a training mixture with tempered source weights."""
    return numbered_copies(mixed(spark.read.parquet(f"{folder}/documents.parquet")))
