"""Monthly arrival files taken from the landing folder into the lake, with a ledger of what was loaded.

The landing folder is listed without opening the files. Those that the ledger lacks are converted and stored as
whole months, then counted, and only then entered in the ledger. So a file whose load fails is taken again by the
next run, which writes the same months anew. A file holds its month whole: one that is delivered again replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.plans.arrivals import LAKE_SCHEMA, PARTITION_COLUMNS, RAW_SCHEMA, convert_records
from lakeworks.sources.bookmarks import FILE_SCHEMA, Bookmark
from lakeworks.sources.files import sink_parquet
from lakeworks.sources.inventory import path_in_inventory

LEDGER_SCHEMA = f"{FILE_SCHEMA}, i94yr bigint, i94mon bigint, raw_rows bigint, stored_rows bigint"
LEDGER_COLUMNS = ["i94yr", "i94mon", "run", "size_bytes", "modified_at", "raw_rows", "stored_rows"]


class IntakeError(ValueError):
    """The lake does not hold what was loaded into it."""


def take_in(spark: SparkSession, landing: str, lake: str, ledger: str) -> DataFrame:
    """One run: loads every file that the ledger lacks and returns the whole ledger, one row per file and month."""
    book = Bookmark(spark, ledger, LEDGER_SCHEMA)
    files = book.new_files(landing).collect()
    if files:
        raw = spark.read.schema(RAW_SCHEMA).parquet(*[f.path for f in files])
        sink_parquet(convert_records(raw), lake, partition_by=PARTITION_COLUMNS, replace_partitions=True, distinct=True)
        book.enter(_checked(raw, spark.read.schema(LAKE_SCHEMA).parquet(lake), spark.createDataFrame(files, FILE_SCHEMA)), book.next_run())
    return book.files()


def _checked(raw: DataFrame, lake: DataFrame, files: DataFrame) -> DataFrame:
    """The ledger rows of the loaded files; an error if the lake lacks a month of theirs. A file without rows has no month."""
    month = [F.col(c).try_cast("bigint").alias(c) for c in PARTITION_COLUMNS]
    read = raw.groupBy(path_in_inventory(F.col("_metadata.file_path")).alias("path"), *month).agg(F.count(F.lit(1)).alias("raw_rows"))
    held = lake.groupBy(*[F.col(c).alias(f"lake_{c}") for c in PARTITION_COLUMNS]).agg(F.count(F.lit(1)).alias("stored_rows"))
    same = F.col("raw_rows").isNotNull()
    for c in PARTITION_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"lake_{c}"))
    found = files.join(read, "path", "left").join(held, same, "left")
    rows = found.select("path", "size_bytes", "modified_at", *PARTITION_COLUMNS, "raw_rows", "stored_rows").collect()
    if any(r.raw_rows and not r.stored_rows for r in rows):
        raise IntakeError("the lake lacks some months of the new files")
    return files.sparkSession.createDataFrame(rows, LEDGER_SCHEMA).fillna(0, ["raw_rows", "stored_rows"])
