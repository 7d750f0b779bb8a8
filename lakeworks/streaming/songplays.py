"""Incremental song-play fact rows from a folder of arriving activity-log files.

A Structured Streaming query reads new log files, keeps the distinct play events (the set of
events already seen lives in the checkpointed state store, so an event delivered again in a later
file is not appended twice), joins them to the static song catalogue and appends fact rows to a
Parquet folder. The file sink commits each batch together with the checkpoint, so a query that is
stopped and started again on the same checkpoint resumes where it left off and appends nothing
twice. No watermark is set: a late event is handled like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.plans.songs import EVENT_SCHEMA, PLAY_PAGE, SONGPLAY_COLUMNS, song_lookup

ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def songplay_stream(spark: SparkSession, log_dir: str, songs: DataFrame,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The streaming frame of new fact rows (no surrogate id) for log files arriving in ``log_dir``."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.json(log_dir)
    new_plays = events.where((F.col("page") == PLAY_PAGE) & (F.col("userId") != "")).dropDuplicates()
    lk = song_lookup(songs)
    cond = [new_plays["song"] == lk["title"], new_plays["artist"] == lk["artist_name"],
            new_plays["length"] == lk["duration"]]
    return new_plays.join(lk, cond, "inner").select(
        F.timestamp_millis("ts").alias("start_time"),
        F.col("userId").cast("bigint").alias("user_id"),
        "level", "song_id", "artist_id",
        F.col("sessionId").cast("string").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    ).select(*SONGPLAY_COLUMNS)


def append_songplays(spark: SparkSession, log_dir: str, songs: DataFrame, sink_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None, timeout_s: float | None = None) -> None:
    """Processes every log file not yet processed and appends its fact rows to ``sink_dir``.

    Runs as an ``availableNow`` trigger (all pending files, then stop), which suits a scheduled job;
    the same query with a processing-time trigger runs continuously. The de-duplication state is
    kept in RocksDB so it may grow beyond executor memory.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
    q = (songplay_stream(spark, log_dir, songs, max_files_per_trigger).writeStream
         .format("parquet").outputMode("append")
         .option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination(timeout_s)
    if q.isActive:
        q.stop()
        raise TimeoutError(f"song-play stream did not finish within {timeout_s} s")
    if q.exception() is not None:
        raise q.exception()


def read_songplays(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The fact rows committed so far (the file sink's log decides which files count)."""
    return spark.read.parquet(sink_dir)
