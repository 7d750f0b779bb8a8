"""Catalog and table maintenance on plain Parquet tables.

Parquet tables have no primary keys, identity columns or ``MERGE``; the operators here provide
the same guarantees explicitly: DDL that is safe to repeat, inserts aligned by column name, key and
not-null checks, and an upsert that writes a new table version and then repoints the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _db_of(table: str) -> str | None:
    return table.split(".")[0] if "." in table else None


def table_ddl(spark: SparkSession, table: str, schema: str, location: str | None = None,
              partition_by: Sequence[str] = (), drop: bool = False) -> None:
    """Idempotent create database / create table; ``drop`` removes the table if it exists."""
    db = _db_of(table)
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    if drop:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        return
    part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING parquet{part}{loc}")
    if partition_by and location:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def register_partitioned_table(spark: SparkSession, table: str, path: str, schema: str,
                               partition_by: Sequence[str], replace: bool = False) -> None:
    """Registers existing Parquet files (``k=v`` folders) as a catalog table and finds its partitions."""
    db = _db_of(table)
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    table_ddl(spark, table, schema, location=path, partition_by=partition_by)


def catalog_list(spark: SparkSession, db: str) -> DataFrame:
    """``(table_name, column_name, data_type, is_partition)`` for every table of a database.

    The catalog is metadata held by the driver; the listing is a small frame built from it.
    """
    rows = []
    for t in spark.catalog.listTables(db):
        for c in spark.catalog.listColumns(f"{db}.{t.name}"):
            rows.append((t.name, c.name, c.dataType.lower(), bool(c.isPartition)))
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, is_partition boolean")


def insert_rows(df: DataFrame, table: str) -> None:
    """Appends rows to a table, aligned by column name (missing columns become null)."""
    target = df.sparkSession.table(table)
    cols = [F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c) for c, t in target.dtypes]
    df.select(*cols).write.insertInto(table)


def check_constraints(df: DataFrame, primary_key: Sequence[str], not_null: Sequence[str]) -> DataFrame:
    """``(rule, violations, passed)`` for a (composite) key and not-null rules.

    Key violations = rows − distinct key tuples (null is a key value like any other). One grouped
    pass on the key with map-side partial counts, then a global sum over the distinct keys.
    """
    key_rule = "key_" + "_".join(primary_key)
    per_key = df.groupBy(*primary_key).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"not_null_{c}") for c in not_null])
    wide = per_key.agg(
        (F.sum("__rows") - F.count(F.lit(1))).alias(key_rule),
        *[F.sum(f"not_null_{c}").alias(f"not_null_{c}") for c in not_null])
    names = [key_rule, *[f"not_null_{c}" for c in not_null]]
    stack = ", ".join(f"'{n}', CAST(coalesce(`{n}`, 0) AS BIGINT)" for n in names)
    return (wide.selectExpr(f"stack({len(names)}, {stack}) AS (rule, violations)")
            .withColumn("passed", F.col("violations") == 0))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], update_cols: Sequence[str]) -> DataFrame:
    """Insert new keys; for existing keys replace only ``update_cols`` (a source null overwrites).

    One full outer join on the keys; the source must hold one row per key. Re-applying the same
    source gives the same result.
    """
    s = source.select(*keys, *[F.col(c).alias(f"__s_{c}") for c in source.columns if c not in keys],
                      F.lit(True).alias("__in_s"))
    t = target.withColumn("__in_t", F.lit(True))
    j = t.join(s, list(keys), "full")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.when(F.col("__in_s"), F.col(f"__s_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.when(F.col("__in_t"), F.col(c)).otherwise(F.col(f"__s_{c}")).alias(c))
    return j.select(*out)


def replace_table(spark: SparkSession, df: DataFrame, table: str, root: str, version: str) -> DataFrame:
    """Writes ``df`` to a new version folder, then repoints ``table`` at it.

    The old version stays untouched until the new one is complete, so a failed write leaves the
    table as it was.
    """
    path = f"{root}/v={version}"
    df.write.mode("errorifexists").parquet(path)
    db = _db_of(table)
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    return spark.table(table)
