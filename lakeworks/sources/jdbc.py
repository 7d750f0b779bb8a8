"""Relational databases over JDBC: partitioned reads, and batched loads of star-schema tables.

Each Spark task opens its own connection and inserts its rows in batches of ``batch_size``; the
number of concurrent connections is capped by ``max_connections`` (the frame is coalesced to that
many partitions), so a large cluster does not overwhelm the database. Tables are written in the
order given, dimensions before facts, so foreign keys can be enforced by the database.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def read_jdbc(spark, url: str, table: str, split_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int = 8, properties: Mapping[str, str] | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """Reads a database table; with ``split_column`` and bounds, ``partitions`` tasks read ranges
    of that column in parallel instead of one task reading the whole table."""
    opts = dict(properties or {})
    opts["fetchsize"] = str(fetch_size)
    if split_column is None:
        return spark.read.jdbc(url, table, properties=opts)
    return spark.read.jdbc(url, table, column=split_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=opts)


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
               batch_size: int = 1000, max_connections: int = 8, mode: str = "append") -> None:
    """Inserts ``df`` into ``table`` at ``url`` with batched statements, one transaction per task."""
    out = df.coalesce(max_connections) if df.rdd.getNumPartitions() > max_connections else df
    opts = dict(properties or {})
    opts.update({"batchsize": str(batch_size), "numPartitions": str(max_connections),
                 "isolationLevel": opts.get("isolationLevel", "READ_COMMITTED")})
    out.write.mode(mode).jdbc(url, table, properties=opts)


def export_star_schema(tables: Mapping[str, DataFrame], url: str, properties: Mapping[str, str] | None = None,
                       batch_size: int = 1000, max_connections: int = 8) -> None:
    """Writes every ``name -> frame`` pair in the given order (dimensions first, then facts)."""
    for name, df in tables.items():
        write_jdbc(df, url, name, properties, batch_size, max_connections)
