"""Change capture on the account table by an id high-water mark, and a replayable consumer.

Each poll reads only rows whose id is above the mark (the filter reaches the Parquet scan, so row
groups below the mark are skipped) and publishes them in the log as one new ``poll=N`` folder. The
mark is not stored apart from the data: it is the largest id in the log, so the mark and the log can
never disagree. The rows are first written to a folder that readers skip and published by one rename,
so a poll interrupted at any point leaves neither new rows nor a new mark. This needs a file system
whose renames are atomic. The consumer is a Structured Streaming query over the log with its
own checkpoint, so it starts from the earliest entry and, after a stop, resumes without repeats.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.session import run_dir
from lakeworks.sources.files import publish_folder

LOG_SCHEMA = "id bigint, name string, poll bigint"


def accounts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/accounts.parquet")


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The committed log; an empty frame before the first publishing poll."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(log_dir)
    except Exception as exc:  # no poll has published yet
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], LOG_SCHEMA)
        raise


def log_mark(spark: SparkSession, log_dir: str) -> tuple[int | None, int]:
    """(largest published id or None, number of the last publishing poll or 0)."""
    row = read_log(spark, log_dir).agg(F.max("id"), F.max("poll")).first()
    return row[0], int(row[1] or 0)


def poll_changes(source: DataFrame, log_dir: str) -> int:
    """Publishes the source rows above the mark as the next poll; returns that poll's number or 0."""
    spark = source.sparkSession
    mark, last = log_mark(spark, log_dir)
    new = source.select(F.col("id").cast("bigint").alias("id"), "name")
    if mark is not None:
        new = new.where(F.col("id") > F.lit(mark))
    if new.isEmpty():
        return 0
    poll = last + 1
    staged = f"{log_dir}/_staged-{uuid.uuid4().hex}"
    new.write.parquet(staged)
    publish_folder(spark, staged, f"{log_dir}/poll={poll}")
    return poll


def replay_log(spark: SparkSession, log_dir: str, sink_dir: str, checkpoint_dir: str,
               timeout_s: float | None = None) -> None:
    """Consumes every log entry not yet consumed (from the earliest) and appends it to ``sink_dir``."""
    stream = spark.readStream.schema(LOG_SCHEMA).parquet(log_dir).select("id", "name")
    q = (stream.writeStream.format("parquet").outputMode("append").option("path", sink_dir)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination(timeout_s)
    if q.isActive:
        q.stop()
        raise TimeoutError(f"log replay did not finish within {timeout_s} s")
    if q.exception() is not None:
        raise q.exception()


def accounts_change_capture(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Two polls of the account table: the first publishes every row, the second finds nothing new."""
    log_dir = f"{out or run_dir(spark, 'accounts_log')}/log"
    src = accounts(spark, root)
    poll_changes(src, log_dir)
    poll_changes(src, log_dir)
    return read_log(spark, log_dir)


def accounts_stream_replay(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publishes the table, consumes the log, polls again and restarts the consumer."""
    base = out or run_dir(spark, "accounts_replay")
    log_dir, sink, ckpt = f"{base}/log", f"{base}/consumed", f"{base}/checkpoint"
    src = accounts(spark, root)
    poll_changes(src, log_dir)
    replay_log(spark, log_dir, sink, ckpt, timeout_s=600)
    poll_changes(src, log_dir)
    replay_log(spark, log_dir, sink, ckpt, timeout_s=600)
    return spark.read.parquet(sink).select("id", "name")


ACCOUNTS_CHANGE_CAPTURE_SQL = "SELECT CAST(id AS BIGINT) AS id, name, CAST(1 AS BIGINT) AS poll FROM accounts"

ACCOUNTS_STREAM_REPLAY_SQL = "SELECT CAST(id AS BIGINT) AS id, name FROM accounts"
