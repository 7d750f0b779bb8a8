"""Connected components of a graph given as a table of links, by alternating star operations.

Large-star points every neighbour that is greater than a node to the smallest node next to it; small-star
does the same for the node itself and its smaller neighbours. Alternating both turns every component into
a star around its smallest node in a logarithmic number of rounds. Each round is a grouped minimum and a
join, so a node with very many neighbours is combined before the shuffle and never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Expects links that point from the greater node ``a`` to the smaller ``b``."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Takes links (a, b) between integer nodes; returns (node, component), the smallest node of its component.

    Loops and repeated links do no harm. Nodes without a link do not appear.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "components")
    before = None
    while True:
        links = stored(_small_star(_large_star(links)).where("a != b").distinct(), "components")
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
