"""CSV folders as one table when their files differ in columns, column order and number formats.

Every file starts with a line of column names. A crawl notes the names and the narrowest fitting type of each column for
every file that it has not seen, and renews the table's definition. The files stay as they are: the table takes each
value from where its own file keeps that column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.sources.bookmarks import FILE_SCHEMA, Bookmark
from lakeworks.sources.files import path_exists
from lakeworks.sources.inventory import path_in_inventory

# From narrow to wide; a column has the widest type that one of its files needs.
TYPES = ["bigint", "double", "string"]
ENTRY_SCHEMA = f"{FILE_SCHEMA}, uri string, columns array<struct<name: string, type: int>>"


def _needed_type(value: Column) -> Column:
    """The index in ``TYPES`` that a text needs; a null fits all."""
    fits = F.when(value.isNull() | value.try_cast("bigint").isNotNull(), 0)
    return fits.when(value.try_cast("double").isNotNull(), 1).otherwise(2)


def _described(spark: SparkSession, files: DataFrame) -> DataFrame:
    """``files`` with the columns of each, in the order of its first line."""
    paths = [f.path for f in files.select("path").collect()]
    lines = spark.read.text(paths).select("value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("at"))
    first = lines.where("file_block_start = 0").groupBy(F.col("file_path").alias("uri")).agg(F.min_by("value", "at").alias("line"))
    headers = first.select("uri", F.transform(F.split("line", ","), lambda c: F.trim(c, F.lit('" '))).alias("names")).persist()
    try:
        fields = [f"c{i}" for i in range(headers.agg(F.max(F.size("names"))).first()[0])]
        rows = spark.read.schema(", ".join(f"{c} string" for c in fields)).option("header", True).csv(paths)
        types = rows.groupBy(F.col("_metadata.file_path").alias("uri")).agg(F.array(*[F.max(_needed_type(F.col(c))) for c in fields]).alias("types"))
        columns = F.transform("names", lambda name, i: F.struct(name.alias("name"), F.coalesce(F.get("types", i), F.lit(0)).alias("type")))
        found = headers.join(types, "uri", "left").select(path_in_inventory(F.col("uri")).alias("path"), "uri", columns.alias("columns"))
        return spark.createDataFrame(files.join(found, "path").select("path", "size_bytes", "modified_at", "uri", "columns").collect(), ENTRY_SCHEMA)
    finally:
        headers.unpersist()


def crawl_named_columns(spark: SparkSession, root: str, table: str, partition: str, record: str) -> int:
    """Registers the CSV files below ``root``, in folders ``partition=value``, as ``table``, or brings it up to date.

    Columns go by name; a file without a column has null there. New columns come last, and a column becomes a double or a
    text once a file needs it. ``record`` is the folder that remembers the files of earlier crawls. Rows of new files show
    when they are entered there, after the definition is renewed, so a crawl that stops half-way changes no value.
    Returns the number of new files. Names in the first lines must not hold commas.
    """
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.')[0]}")
    known = Bookmark(spark, record, ENTRY_SCHEMA)
    if not path_exists(spark, record):
        known.enter(spark.createDataFrame([], ENTRY_SCHEMA), 0)
    files, run = known.new_files(root), known.next_run()
    new = spark.createDataFrame([], ENTRY_SCHEMA) if files.isEmpty() else _described(spark, files)
    entries = known.files().unionByName(new.withColumn("run", F.lit(run)))
    columns = (entries.select("run", F.posexplode("columns").alias("at", "column")).groupBy("column.name")
               .agg(F.min(F.struct("run", "at")).alias("order"), F.max("column.type").alias("type"), F.max("at").alias("last")).orderBy("order").collect())
    if not columns:
        return 0
    _register_files(spark, root, f"{table}_files", partition, 1 + max(c["last"] for c in columns))
    _define(spark, table, partition, record, [(c["name"], TYPES[c["type"]]) for c in columns])
    count = new.count()
    if count:
        known.enter(new, run)
    return count


def _register_files(spark: SparkSession, root: str, table: str, partition: str, width: int) -> None:
    """The files as a table of texts by position, with at least ``width`` of them, and its partitions as the folders are now."""
    if not spark.catalog.tableExists(table):
        fields = ", ".join(f"c{i} string" for i in range(width))
        spark.sql(f"CREATE TABLE {table} ({fields}, `{partition}` string) USING csv OPTIONS (header 'true') PARTITIONED BY (`{partition}`) LOCATION '{root}'")
    there = len(spark.table(table).columns) - 1
    if width > there:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(f'c{i} string' for i in range(there, width))})")
    spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")
    spark.catalog.refreshTable(table)


def _define(spark: SparkSession, table: str, partition: str, record: str, columns: list[tuple[str, str]]) -> None:
    fields = ", ".join(c for c in spark.table(f"{table}_files").columns if c != partition)
    text = lambda name: "'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'"
    quoted = lambda name: "`" + name.replace("`", "``") + "`"
    values = [f"try_cast(get(fields, CAST(array_position(names, {text(name)}) AS INT) - 1) AS {kind}) AS {quoted(name)}" for name, kind in columns]
    spark.sql(f"""
        CREATE OR REPLACE VIEW {table} AS SELECT {', '.join(values)}, {quoted(partition)}
        FROM (SELECT array({fields}) AS fields, {quoted(partition)}, _metadata.file_path AS uri FROM {table}_files)
        JOIN (SELECT uri, max_by(columns.name, run) AS names FROM parquet.`{record}` GROUP BY uri) USING (uri)""")
