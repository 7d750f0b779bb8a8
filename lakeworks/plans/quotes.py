"""Daily price files: catalog registration, typed Parquet, incremental loads and price reports.

Price files arrive as CSV with a header, one folder per ticker (``partition_0=<ticker>``). The
jobs here register that folder tree as a partitioned catalog table, map its columns to types
(values that do not fit become null rather than failing the job), load only newly arrived files on
each run (the Structured Streaming file source's checkpoint is the bookmark of processed files),
and compute per-ticker reports. Per-ticker windows use the bucketed moving average, so one ticker
holding a large share of all rows is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeworks.operators.ordering import moving_average, sample_every_nth
from lakeworks.session import run_dir
from lakeworks.sources.bookmarks import Bookmark, load_new_files
from lakeworks.sources.files import sink_csv
from lakeworks.sources.inventory import file_inventory

# Target type of every price column (the mapping from crawled text to typed columns).
QUOTE_TYPES = [
    ("date", "string"), ("open", "double"), ("high", "double"), ("low", "double"), ("close", "double"),
    ("adj_close", "double"), ("volume", "bigint"), ("partition_0", "string"),
]
QUOTE_SCHEMA = ", ".join(f"{c} {t}" for c, t in QUOTE_TYPES)
FILE_COLUMNS = [c for c, _ in QUOTE_TYPES if c != "partition_0"]
# As read from CSV before mapping: every field is text, so no value can fail the read.
RAW_FILE_SCHEMA = ", ".join(f"{c} string" for c in FILE_COLUMNS)
ORDER_COLUMNS = ["partition_0", "date", "open", "high", "low", "close", "adj_close", "volume"]

MOVING_ROWS = 6
THIN_EVERY = 4
BUCKET_ROWS = 1_000_000
LOST_FOLDERS = "lost_folders"


def price_quotes(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/price_quotes.parquet")


def map_types(df: DataFrame) -> DataFrame:
    """Casts each column to its target type; a value that does not fit becomes null."""
    return df.select(*[F.col(c).try_cast(t).alias(c) for c, t in QUOTE_TYPES])


# ---------------------------------------------------------------- catalog registration


def register_quotes(spark: SparkSession, root: str, table: str = "prices.quotes") -> list[str]:
    """Registers the ticker folders under ``root`` as one partitioned CSV table; safe to repeat.

    The column types are inferred from the files on first registration; columns that later files have after
    the known ones are added, any other change of the columns is an error. Every registration syncs
    the partitions with the folders: new folders are added, folders that are gone are dropped.
    Returns the partitions that were dropped. All folders that the table has lost and that have not come
    back are listed in its property ``LOST_FOLDERS``, separated by slashes.
    """
    db = table.split(".")[0] if "." in table else None
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    found = spark.read.option("header", True).option("inferSchema", True).csv(root).drop("partition_0").schema.fields
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in found]
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE {table} ({', '.join(columns)}, partition_0 string) USING csv "
                  f"OPTIONS (header 'true') PARTITIONED BY (partition_0) LOCATION '{root}'")
    known = [c for c in spark.table(table).columns if c != "partition_0"]
    if [f.name for f in found[:len(known)]] != known:
        raise ValueError(f"the files of {table} no longer start with its columns {known}")
    if len(found) > len(known):
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(columns[len(known):])})")
    before = {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")
    spark.catalog.refreshTable(table)
    after = {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {table}").select("key", "value").collect())
    noted = set(filter(None, properties.get(LOST_FOLDERS, "").split("/")))
    lost = (noted | before) - after
    if lost != noted:
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{LOST_FOLDERS}' = '{'/'.join(sorted(lost))}')")
    return sorted(before - after)


def registered_folders(spark: SparkSession, table: str = "prices.quotes") -> DataFrame:
    """``partition_0, lost, n_rows, n_volume`` for every folder that the table has or has lost."""
    marks = spark.sql(f"SHOW TBLPROPERTIES {table}").where(F.col("key") == LOST_FOLDERS)
    lost = marks.select(F.explode(F.split("value", "/")).alias("partition")).where(F.col("partition") != "")
    folders = (spark.sql(f"SHOW PARTITIONS {table}").select("partition", F.lit(False).alias("lost"))
               .unionByName(lost.withColumn("lost", F.lit(True))))
    names = folders.select(_unescaped(F.substring_index("partition", "=", -1)).alias("partition_0"), "lost")
    shown = spark.table(table).groupBy("partition_0").agg(F.count(F.lit(1)).alias("n_rows"), F.count("volume").alias("n_volume"))
    return names.join(shown, "partition_0", "left").fillna(0, ["n_rows", "n_volume"]).select("partition_0", "lost", "n_rows", "n_volume")


def _unescaped(folder: Column) -> Column:
    """A value as it was before it became part of a folder's name; a plus sign there stands for itself."""
    return F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B")))


def quotes_table(spark: SparkSession, table: str = "prices.quotes") -> DataFrame:
    """The registered table with the price columns in their target types."""
    return map_types(spark.table(table))


# ---------------------------------------------------------------- typed Parquet and incremental loads


def load_price_table(spark: SparkSession, source: str, out: str, bookmark: str | None) -> int:
    """One run over the files of a Parquet price table: maps the columns to their types and stores them in ``out``.

    With a ``bookmark`` folder, the run commits the files it has stored, and later runs add only files that it lacks.
    Without one, every file is processed and replaces what is in ``out``. Returns the number of files processed.
    """
    read = lambda paths: map_types(spark.read.parquet(*paths))
    if bookmark:
        return load_new_files(Bookmark(spark, bookmark), source, out, read)
    files = file_inventory(spark, source).select("path").collect()
    if files:
        read([f.path for f in files]).write.mode("overwrite").parquet(out)
    return len(files)


def _with_ticker(files: DataFrame) -> DataFrame:
    """Typed rows with ``partition_0`` taken from the ``partition_0=<ticker>`` folder of each file."""
    ticker = F.regexp_extract(F.input_file_name(), r"partition_0=([^/]*)/[^/]*$", 1)
    return map_types(files.withColumn("partition_0", _unescaped(ticker)))


def incremental_quotes(spark: SparkSession, source: str, out: str, bookmark: str | None,
                       timeout_s: float | None = None) -> None:
    """One run: maps the price files not yet processed and appends them to the Parquet table.

    ``bookmark`` is the checkpoint folder of the file stream: it records every file already
    committed, so a rerun, or a restart after a stop, picks up exactly the files that arrived
    since. With ``bookmark=None`` the run keeps no record and processes every file again.
    The folder name of a file gives its ticker.
    """
    if bookmark is None:
        batch = spark.read.schema(RAW_FILE_SCHEMA).option("header", True).option("recursiveFileLookup", "true")
        _with_ticker(batch.csv(source)).write.mode("append").parquet(out)
        return
    files = (spark.readStream.schema(RAW_FILE_SCHEMA).option("header", True)
             .option("recursiveFileLookup", "true").csv(source))
    mapped = _with_ticker(files)
    q = (mapped.writeStream.format("parquet").outputMode("append").option("path", out)
         .option("checkpointLocation", bookmark).trigger(availableNow=True).start())
    q.awaitTermination(timeout_s)
    if q.isActive:
        q.stop()
        raise TimeoutError(f"incremental load did not finish within {timeout_s} s")
    if q.exception() is not None:
        raise q.exception()


# ---------------------------------------------------------------- caller functions


def map_and_keep(df: DataFrame, mapper: Callable[[Row], tuple], keep: Callable[[tuple], bool], schema: str) -> DataFrame:
    """Maps every row to a tuple of ``schema`` with ``mapper`` and keeps the tuples that ``keep`` accepts.

    Both are plain Python functions of the caller. Rows reach them in Arrow batches; nulls arrive as None.
    """
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [t for t in (mapper(Row(**r)) for r in batch.to_pylist()) if keep(t)]
            yield pa.RecordBatch.from_pylist([dict(zip(target.names, t)) for t in kept], schema=target)

    return df.mapInArrow(run, schema)


def day_range(row: Row) -> tuple[str, str, float | None]:
    """Ticker, date and the day's price range as a share of the close; None where it cannot be computed."""
    known = None not in (row.high, row.low) and row.close
    return row.partition_0, row.date, (row.high - row.low) / row.close if known else None


def wide_range_days(spark: SparkSession, root: str, least: float = 0.03) -> DataFrame:
    """Days on which a price moved by more than ``least`` of its close."""
    quotes = price_quotes(spark, root).select("partition_0", "date", *[F.col(c).cast("double").alias(c) for c in ("high", "low", "close")])
    return map_and_keep(quotes, day_range, lambda t: t[2] is not None and t[2] > least,
                        "partition_0 string, date string, day_range double")


# ---------------------------------------------------------------- reports


def max_close(df: DataFrame) -> DataFrame:
    return df.groupBy("partition_0").agg(F.max("close").alias("max_close"))


def adj_close_moving_average(df: DataFrame, rows: int = MOVING_ROWS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Mean of the non-null adjusted closes over each row and the ``rows - 1`` before it per ticker."""
    d = df.select("partition_0", F.to_date("date").alias("date"), "adj_close", "open", "high", "low", "close",
                  "volume")
    order = ["date", "adj_close", "open", "high", "low", "close", "volume"]
    out = moving_average(d, "adj_close", order, ["partition_0"], preceding=rows - 1, name="moving_average",
                         bucket_rows=bucket_rows)
    return out.select("partition_0", "date", "adj_close", "moving_average")


def write_moving_average(df: DataFrame, out: str, single_file: bool = False) -> DataFrame:
    """Writes the report as CSV with a header (overwrite) and returns it read back."""
    sink_csv(df, out, header=True, single_file=single_file)
    return (df.sparkSession.read.schema("partition_0 string, date date, adj_close double, moving_average double")
            .option("header", True).csv(out))


def every_nth(df: DataFrame, n: int = THIN_EVERY) -> DataFrame:
    """Every n-th row in (ticker, date, prices, volume) order, never the last row."""
    kept = sample_every_nth(df, ORDER_COLUMNS, n)
    return kept.select("partition_0", F.to_date("date").alias("date"), "close")


# ---------------------------------------------------------------- named queries


def quotes_to_parquet(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The typed price table in ``out``. Its bookmark lies there as well, so running again adds new files only."""
    out = out or run_dir(spark, "quotes_parquet")
    load_price_table(spark, f"{root}/price_quotes.parquet", out, f"{out}/_bookmark")
    return spark.read.schema(QUOTE_SCHEMA).parquet(out).select(*[c for c, _ in QUOTE_TYPES])


def quotes_moving_average(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    report = adj_close_moving_average(price_quotes(spark, root))
    return write_moving_average(report, out or run_dir(spark, "quotes_moving_average"))


def quotes_every_nth(spark: SparkSession, root: str) -> DataFrame:
    return every_nth(price_quotes(spark, root))


def ticker_max_close(spark: SparkSession, root: str) -> DataFrame:
    return max_close(price_quotes(spark, root))


QUOTES_TO_PARQUET_SQL = """
SELECT date, try_cast(open AS DOUBLE) AS open, try_cast(high AS DOUBLE) AS high, try_cast(low AS DOUBLE) AS low,
       try_cast(close AS DOUBLE) AS close, try_cast(adj_close AS DOUBLE) AS adj_close,
       try_cast(volume AS BIGINT) AS volume, partition_0
FROM price_quotes
"""

QUOTES_MOVING_AVERAGE_SQL = """
SELECT partition_0, CAST(date AS DATE) AS date, adj_close,
       avg(adj_close) OVER (PARTITION BY partition_0
                            ORDER BY CAST(date AS DATE), adj_close NULLS FIRST, open NULLS FIRST, high NULLS FIRST,
                                     low NULLS FIRST, close NULLS FIRST, volume NULLS FIRST
                            ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS moving_average
FROM price_quotes
"""

QUOTES_EVERY_NTH_SQL = """
SELECT partition_0, CAST(date AS DATE) AS date, close FROM (
  SELECT *, row_number() OVER (ORDER BY partition_0 NULLS FIRST, date NULLS FIRST, open NULLS FIRST,
                                        high NULLS FIRST, low NULLS FIRST, close NULLS FIRST,
                                        adj_close NULLS FIRST, volume NULLS FIRST) - 1 AS pos,
         count(*) OVER () AS total
  FROM price_quotes
) WHERE pos % 4 = 0 AND pos < total - 1
"""

WIDE_RANGE_DAYS_SQL = """
SELECT partition_0, date, (CAST(high AS DOUBLE) - CAST(low AS DOUBLE)) / CAST(close AS DOUBLE) AS day_range
FROM price_quotes WHERE close <> 0 AND (CAST(high AS DOUBLE) - CAST(low AS DOUBLE)) / CAST(close AS DOUBLE) > 0.03
"""

TICKER_MAX_CLOSE_SQL = "SELECT partition_0, max(close) AS max_close FROM price_quotes GROUP BY partition_0"
