"""File readers and writers.

Readers prefer a declared schema: inference costs an extra pass over the data and can change types
between runs. Writers never collapse to one file unless the caller asks for it, because a single
output file means a single writing task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def dealt_out(df: DataFrame, partition_by: Sequence[str], partitions: int | None = None, distinct: bool = False) -> DataFrame:
    """The rows in ranges of the partition keys and a hash of the whole row; ``distinct`` keeps one of equal rows.

    Equal rows fall into one range, so they are found without another shuffle.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    rows = df.withColumn("__spread", spread).repartitionByRange(n, *partition_by, "__spread")
    return (rows.dropDuplicates() if distinct else rows).drop("__spread")


def sink_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite",
                 partitions: int | None = None, observed: tuple[Observation, Sequence[Column]] | None = None,
                 replace_partitions: bool = False, distinct: bool = False) -> str:
    """Writes Parquet, partitioned or flat.

    For a partitioned write the rows are first range-partitioned on the partition keys followed by
    a hash of the whole row. Each task then holds a contiguous slice of few partition values and
    writes few files, and a partition value holding a large share of the rows is spread over
    several tasks instead of being written by one.

    ``observed`` takes an observation and the aggregates to fill it with while the rows are written. They are taken
    after the rows are dealt out, as a range partition first reads its input once to find its bounds.
    ``replace_partitions`` overwrites only the partition values among the rows and leaves all others.
    ``distinct`` writes equal rows once.
    """
    if partition_by:
        w = dealt_out(df, partition_by, partitions, distinct)
    else:
        w = df.dropDuplicates() if distinct else df
    if observed:
        w = w.observe(observed[0], *observed[1])
    writer = w.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic" if replace_partitions else "static")
    writer.parquet(path)
    return path


def sink_json(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Writes JSON Lines."""
    df.write.mode(mode).json(path)
    return path


def sink_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",", single_file: bool = False,
             mode: str = "overwrite") -> str:
    """Writes CSV; one file only when ``single_file`` (then one task writes everything)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).option("header", header).option("sep", sep).csv(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def publish_folder(spark: SparkSession, staged: str, final: str) -> None:
    """Renames a finished folder to the name that readers know; an error if that name is taken."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(staged).getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(path(final)) or not files.rename(path(staged), path(final)):
        raise FileExistsError(f"{final} could not be published")
