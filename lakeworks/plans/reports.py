"""Logged reports: each report run is appended to a result log as one JSON document.

An entry carries the report name with the run time (epoch microseconds), a description, the
period, an optional third dimension and the plotted series as two aligned text arrays. The series
is gathered by Spark into one row per run; its length is bounded by the number of days in the
report's period, never by the number of records.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.plans.arrivals import CONVERTED_ARRIVALS_SQL, arrivals, daily_totals
from lakeworks.session import shared_root

LOG_SCHEMA = ("name string, description string, start_date string, end_date string, third_dimension string, "
              "x array<string>, y array<string>")

RUN_TIME = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)

DESCRIPTIONS = {
    "daily_arrivals": "Total arrivals per arrival date",
    "port_day_matrix": "Arrivals per port and day",
}


def result_log_path(spark: SparkSession) -> str:
    return f"{shared_root(spark)}/lakeworks/result_log"


def run_name(report: str, run_time: dt.datetime) -> str:
    micros = int(run_time.timestamp()) * 1_000_000 + run_time.microsecond
    return f"{report}-{micros}"


def log_entry(series: DataFrame, report: str, run_time: dt.datetime, first: str, last: str,
              x_col: str, y_col: str | None, third: DataFrame | None = None) -> DataFrame:
    """One log row: the series sorted by x, as text arrays (y empty when ``y_col`` is None)."""
    pair = F.struct(F.date_format(x_col, "yyyy-MM-dd").alias("x"),
                    (F.col(y_col).cast("string") if y_col else F.lit(None).cast("string")).alias("y"))
    packed = series.agg(F.array_sort(F.collect_list(pair)).alias("s"))
    entry = packed.select(
        F.lit(run_name(report, run_time)).alias("name"),
        F.lit(DESCRIPTIONS.get(report, report)).alias("description"),
        F.lit(first).alias("start_date"), F.lit(last).alias("end_date"),
        F.transform("s", lambda e: e["x"]).alias("x"),
        (F.transform("s", lambda e: e["y"]) if y_col else F.array().cast("array<string>")).alias("y"),
    )
    if third is not None:
        entry = entry.crossJoin(third)
    else:
        entry = entry.withColumn("third_dimension", F.lit(""))
    return entry.select("name", "description", "start_date", "end_date", "third_dimension", "x", "y")


def append_log(spark: SparkSession, entries: DataFrame, path: str | None = None) -> DataFrame:
    """Appends entries (one JSON document each) and returns those of this run as read back from the log."""
    p = path or result_log_path(spark)
    run = uuid.uuid4().hex
    entries.withColumn("run_id", F.lit(run)).write.mode("append").json(p)
    return spark.read.schema(f"{LOG_SCHEMA}, run_id string").json(p).where(F.col("run_id") == run).drop("run_id")


def daily_arrivals(spark: SparkSession, root: str, run_time: dt.datetime = RUN_TIME,
                   first: str = "2016-04-01", last: str = "2016-04-30", log_path: str | None = None) -> DataFrame:
    """Total arrivals per arrival date over the period (date order), logged as a report run."""
    series = daily_totals(arrivals(spark, root), first, last)
    append_log(spark, log_entry(series, "daily_arrivals", run_time, first, last, "arrival_date", "total"), log_path)
    return series


def report_result_log(spark: SparkSession, root: str, run_time: dt.datetime = RUN_TIME,
                      log_path: str | None = None) -> DataFrame:
    """Runs the daily total and the port × day matrix reports and logs both runs."""
    clean = arrivals(spark, root)
    daily = daily_totals(clean, "2016-04-01", "2016-04-30")
    e1 = log_entry(daily, "daily_arrivals", run_time, "2016-04-01", "2016-04-30", "arrival_date", "total")
    days = daily_totals(clean, "2016-04-01", "2016-04-07").select(F.col("arrival_date").alias("day"))
    ports = (clean.where(F.col("arrdate").between(F.to_date(F.lit("2016-04-01")), F.to_date(F.lit("2016-04-07"))))
             .select("i94port").distinct()
             .agg(F.array_join(F.array_sort(F.collect_list("i94port")), ",").alias("third_dimension")))
    e2 = log_entry(days, "port_day_matrix", run_time, "2016-04-01",
                   "2016-04-07", "day", None, ports)
    return append_log(spark, e1.unionByName(e2), log_path)


DAILY_ARRIVALS_SQL = f"""
WITH a AS ({CONVERTED_ARRIVALS_SQL})
SELECT arrdate AS arrival_date, CAST(sum(count) AS BIGINT) AS total FROM a
WHERE arrdate BETWEEN DATE '2016-04-01' AND DATE '2016-04-30'
GROUP BY arrdate ORDER BY arrdate
"""
