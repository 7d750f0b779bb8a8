"""The lake's catalog: create the database and its tables if missing, and list their columns.

Creation is idempotent (``IF NOT EXISTS``), so a scheduled job may run it every time; a table can
be dropped on request and then no longer appears in the listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeworks.operators.tables import catalog_list, table_ddl
from lakeworks.plans.arrivals import arrivals, convert_records, read_raw_arrivals, write_lake
from lakeworks.plans.labels import code_entries, country_codes, port_codes, read_label_texts
from lakeworks.session import run_dir

LAKE_DB = "lake"


def ensure_lake_tables(spark: SparkSession, root: str, db: str = LAKE_DB) -> None:
    """Creates ``db`` and its ``arrivals``, ``country_codes`` and ``port_codes`` tables if missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    if not spark.catalog.tableExists(f"{db}.arrivals"):
        write_lake(spark, convert_records(read_raw_arrivals(spark, root)), run_dir(spark, "lake_arrivals"), f"{db}.arrivals")
    for name, build in (("country_codes", country_codes), ("port_codes", port_codes)):
        if not spark.catalog.tableExists(f"{db}.{name}"):
            path = run_dir(spark, f"lake_{name}")
            build(spark, root).write.parquet(path)
            spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{name} USING parquet LOCATION '{path}'")


def drop_lake_table(spark: SparkSession, name: str, db: str = LAKE_DB) -> None:
    table_ddl(spark, f"{db}.{name}", "", drop=True)


def catalog_listing(spark: SparkSession, root: str) -> DataFrame:
    ensure_lake_tables(spark, root)
    return catalog_list(spark, LAKE_DB)


def sql_query(spark: SparkSession, text: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Answers SQL text over named frames, with its filters and columns pushed down into them.

    The names stand for the frames while the text is analysed. Temporary views of the same names are put back after that.
    """
    views = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    kept = {name: spark.table(name) for name in tables if name.lower() in views}
    try:
        for name, frame in tables.items():
            frame.createOrReplaceTempView(name)
        return spark.sql(text)
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
        for name, frame in kept.items():
            frame.createOrReplaceTempView(name)


MODES_SQL = """
SELECT m.label AS mode, COUNT(*) AS n, COUNT(DISTINCT a.i94port) AS ports
FROM DF_I94_TABLE a LEFT JOIN MODES m ON a.i94mode = TRY_CAST(m.code AS BIGINT) GROUP BY m.label
"""


def arrivals_by_mode(spark: SparkSession, root: str) -> DataFrame:
    """Records and ports per arrival mode, asked as SQL text over the arrivals and the mode labels."""
    modes = code_entries(read_label_texts(spark, root)).where("section = 'I94MODE'").select("code", "label")
    return sql_query(spark, MODES_SQL, {"DF_I94_TABLE": arrivals(spark, root), "MODES": modes})
