"""Ordered scans: global positions, pages, top-k, thinning, side-by-side and moving windows.

A window without ``partitionBy`` moves every row into one task. The ordered scan here instead
range-partitions the rows by the sort key, numbers rows inside each range partition, totals each
partition (a table with one row per partition), prefix-sums that tiny table and adds the offsets
back through a broadcast join. Work stays spread over all tasks at any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.session import shared_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index of a partition in its low 33 bits


def _fix_rows(tagged: DataFrame) -> DataFrame:
    """Writes the tagged rows to the shared checkpoint folder and reads them back.

    The partition counts and the rows they offset must come from one and the same partitioning.
    Evaluated twice, a range repartition samples its bounds again (with a seed that differs per
    evaluation), and adaptive execution may coalesce an upstream shuffle differently, so the rows
    could be cut differently; the tags are therefore fixed as stored columns first.
    """
    shared_root(tagged.sparkSession)
    return tagged.checkpoint(eager=True)


def _order_cols(order_by: Sequence[str | Column], nulls_first: bool = True) -> list[Column]:
    out = []
    for c in order_by:
        col = F.col(c) if isinstance(c, str) else c
        if isinstance(c, str):
            col = col.asc_nulls_first() if nulls_first else col.asc_nulls_last()
        out.append(col)
    return out


def with_position(df: DataFrame, order_by: Sequence[str | Column] | None = None, col: str = "pos",
                  start: int = 0, partitions: int | None = None) -> DataFrame:
    """Adds a gap-free position ``start, start+1, …`` in ``order_by`` order (load order if None).

    Rows equal in every sort key may take their positions in either order; give a unique key when
    that matters. Strings sort by code point, nulls first.
    """
    spark = df.sparkSession
    if order_by:
        keys = _order_cols(order_by)
        n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        tagged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    else:
        tagged = df
    tagged = _fix_rows(tagged.withColumn("__pid", F.spark_partition_id())
                       .withColumn("__mid", F.monotonically_increasing_id()))
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__cnt"))
    # One row per partition: a single-task window over it is bounded by the partition count.
    offsets = counts.select(
        "__pid", (F.sum("__cnt").over(Window.orderBy("__pid")) - F.col("__cnt")).alias("__off"))
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), _ROW_BITS)
    return (tagged.join(F.broadcast(offsets), "__pid")
            .withColumn(col, (F.col("__off") + local + F.lit(start)).cast("bigint"))
            .drop("__pid", "__mid", "__off"))


def surrogate_key(df: DataFrame, order_by: Sequence[str | Column] | None = None, col: str = "id",
                  start: int = 1, step: int = 1) -> DataFrame:
    """Identity numbers ``start, start+step, …`` in ``order_by`` order (load order if None)."""
    out = with_position(df, order_by, col="__p")
    return out.withColumn(col, (F.col("__p") * step + start).cast("bigint")).drop("__p")


def fetch_page(df: DataFrame, order_by: Sequence[str | Column], offset: int, n: int) -> DataFrame:
    """Rows ``offset … offset+n-1`` in order. Spark plans this as a top-(offset+n) per task."""
    return df.orderBy(*_order_cols(order_by)).offset(offset).limit(n)


def sample_every_nth(df: DataFrame, order_by: Sequence[str | Column], n: int) -> DataFrame:
    """Keeps positions 0, n, 2n, … in order; the very last row is never kept."""
    pos = with_position(df, order_by, col="__pos")
    total = df.agg(F.count(F.lit(1)).alias("__total"))
    return (pos.crossJoin(F.broadcast(total))
            .where((F.col("__pos") % n == 0) & (F.col("__pos") < F.col("__total") - 1))
            .drop("__total"))


def join_by_position(left: DataFrame, right: DataFrame, left_order: Sequence[str | Column],
                     right_order: Sequence[str | Column], col: str = "pos") -> DataFrame:
    """Side by side by position; the shorter side is padded with nulls."""
    lp = with_position(left, left_order, col=col)
    rp = with_position(right, right_order, col=col)
    return lp.join(rp, col, "full")


def moving_average(df: DataFrame, value: str, order_by: Sequence[str | Column], partition_by: Sequence[str],
                   preceding: int = 5, name: str = "moving_average", bucket_rows: int | None = None) -> DataFrame:
    """Mean of the current and ``preceding`` earlier rows of each series (fewer at the start).

    The plain form partitions by series; that suits series whose length is bounded (days per port,
    trading days per ticker). ``bucket_rows`` handles series of any length: rows get a global
    position from the ordered scan, are cut into buckets of that many rows, and each bucket also
    receives copies of the ``preceding`` rows before it, so no task ever holds more than
    ``bucket_rows + preceding`` rows.
    """
    if bucket_rows is None:
        w = Window.partitionBy(*partition_by).orderBy(*order_by).rowsBetween(-preceding, 0)
        return df.withColumn(name, F.avg(value).over(w))
    keys = [*partition_by, *order_by]
    pos = with_position(df, keys, col="__pos")
    bucket = F.floor(F.col("__pos") / bucket_rows)
    own = pos.withColumn("__b", bucket).withColumn("__ctx", F.lit(False))
    edge = (pos.where(F.col("__pos") % bucket_rows >= bucket_rows - preceding)
            .withColumn("__b", bucket + 1).withColumn("__ctx", F.lit(True)))
    both = own.unionByName(edge)
    w = Window.partitionBy(*partition_by, "__b").orderBy("__pos").rowsBetween(-preceding, 0)
    return (both.withColumn(name, F.avg(value).over(w)).where(~F.col("__ctx"))
            .drop("__pos", "__b", "__ctx"))


def running_in_groups(df: DataFrame, group: Sequence[str], order_by: Sequence[str], sums: Sequence[str],
                      position: str = "k", partitions: int | None = None) -> DataFrame:
    """1-based position and running sums of ``sums`` within each group, in ``order_by`` order.

    A window partitioned by the group would put a group that holds a third of the data into one
    task. Instead rows are range-partitioned on (group, order) so a large group spans many tasks;
    each (task, group) slice is numbered locally, the slice totals (at most one row per task and
    group) are prefix-summed per group, and the offsets are joined back. Rows equal in every sort
    key may take their positions in either order.
    """
    spark = df.sparkSession
    keys = _order_cols([*group, *order_by])
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = _fix_rows(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                       .withColumn("__pid", F.spark_partition_id()).withColumn("__mid", F.monotonically_increasing_id()))
    totals = ranged.groupBy("__pid", *group).agg(
        F.count(F.lit(1)).alias("__cnt"), *[F.sum(s).alias(f"__tot_{s}") for s in sums])
    before = Window.partitionBy(*group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "__pid", *group, F.coalesce(F.sum("__cnt").over(before), F.lit(0)).alias("__off"),
        *[F.coalesce(F.sum(f"__tot_{s}").over(before), F.lit(0)).alias(f"__off_{s}") for s in sums])
    local = Window.partitionBy("__pid", *group).orderBy("__mid").rowsBetween(Window.unboundedPreceding, 0)
    numbered = ranged.select(
        "*", F.count(F.lit(1)).over(local).alias("__lk"), *[F.sum(s).over(local).alias(f"__run_{s}") for s in sums])
    named = offsets.select(F.col("__pid").alias("__of"), *[F.col(g).alias(f"__g_{g}") for g in group],
                           "__off", *[f"__off_{s}" for s in sums])
    same = F.col("__pid") == F.col("__of")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"__g_{g}"))
    joined = numbered.join(named, same).drop("__of", *[f"__g_{g}" for g in group])
    out = joined.withColumn(position, (F.col("__off") + F.col("__lk")).cast("bigint"))
    for s in sums:
        out = out.withColumn(f"running_{s}", F.col(f"__off_{s}") + F.col(f"__run_{s}"))
    drop = ["__pid", "__mid", "__lk", "__off", *[f"__{p}_{s}" for s in sums for p in ("run", "off")]]
    return out.drop(*drop)


def number_runs(df: DataFrame, group: Sequence[str], order_by: Sequence[str], state: str, col: str = "run",
                partitions: int | None = None) -> DataFrame:
    """Numbers the runs of each group 1, 2, …: longest stretches of rows, in ``order_by`` order, with the same ``state``.

    Nulls count as equal. As in ``running_in_groups``, a large group spans many tasks: each (task, group) slice numbers
    the changes inside it, and a table of slices with their first and last state tells where a run goes on across tasks.
    """
    keys = _order_cols([*group, *order_by])
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = _fix_rows(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                       .withColumn("__pid", F.spark_partition_id()).withColumn("__mid", F.monotonically_increasing_id()))
    inside = Window.partitionBy("__pid", *group).orderBy("__mid")
    changed = (F.row_number().over(inside) > 1) & ~F.lag(state).over(inside).eqNullSafe(F.col(state))
    marked = ranged.withColumn("__new", changed.cast("bigint")).withColumn("__new", F.sum("__new").over(inside))
    slices = marked.groupBy("__pid", *group).agg(
        F.min_by(state, "__mid").alias("__first"), F.max_by(state, "__mid").alias("__last"), F.max("__new").alias("__changes"))
    across = Window.partitionBy(*group).orderBy("__pid")
    starts = (F.row_number().over(across) == 1) | ~F.lag("__last").over(across).eqNullSafe(F.col("__first"))
    slices = slices.withColumn("__starts", starts.cast("bigint"))
    reached = F.sum(F.col("__starts") + F.col("__changes")).over(across) - F.col("__changes")
    named = slices.select(F.col("__pid").alias("__of"), *[F.col(g).alias(f"__g_{g}") for g in group], reached.alias("__off"))
    same = F.col("__pid") == F.col("__of")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"__g_{g}"))
    return marked.join(named, same).select(*df.columns, (F.col("__off") + F.col("__new")).alias(col))
