"""Reports on how people travel: length of stay, flows between months, doubtful codes, a monthly dashboard, and
the correction of one file month of the lake.

All reports read the distinct converted arrival records once and aggregate them before any join or window, so those
only see one row per code, month or day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.plans.arrivals import (CONVERTED_ARRIVALS_SQL, LAKE_SCHEMA, PARTITION_COLUMNS, RAW_COLUMNS, arrivals,
                                      convert_records, read_raw_arrivals, write_lake)
from lakeworks.plans.labels import COUNTRY_CODES_SQL, PORT_CODES_SQL, country_table, port_table, read_label_texts
from lakeworks.session import run_dir

# Labels that stand for a code that is no country or port.
PLACEHOLDER_LABEL = r"(?s)^(INVALID|Collapsed|No .* Code)"
DASHBOARD_TOP = 10


def country_labels(texts: DataFrame) -> DataFrame:
    """``code bigint, country``: one label per code, the first in text order if a code repeats."""
    codes = country_table(texts).select(F.col("code").try_cast("bigint").alias("code"), "country")
    return codes.where(F.col("code").isNotNull()).groupBy("code").agg(F.min("country").alias("country"))


def port_labels(texts: DataFrame) -> DataFrame:
    """``code, city_state``: one label per code, the first in text order if a code repeats."""
    return port_table(texts).groupBy("code").agg(F.min("city_state").alias("city_state"))


def stays(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Visits, missing departures, mean days of stay and late departures per country of residence."""
    days = F.datediff("depdate", "arrdate")
    per = df.where(F.col("i94res").isNotNull()).groupBy("i94res").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("depdate").isNull()).alias("no_departure"),
        F.avg(days).alias("mean_days"), F.count_if(F.col("depdate") > F.col("dtaddto")).alias("overstayed"))
    return per.join(countries, per["i94res"] == countries["code"], "left").select(
        "i94res", "country", "visits", "no_departure", "mean_days", "overstayed")


def invalid_codes(df: DataFrame, countries: DataFrame, ports: DataFrame) -> DataFrame:
    """Records per field and code that has no label, or only a label that marks it as no real place."""
    used = df.selectExpr("stack(3, 'i94cit', string(i94cit), 'i94res', string(i94res), 'i94port', i94port) AS (field, code)")
    counts = used.where(F.col("code").isNotNull()).groupBy("field", "code").agg(F.count(F.lit(1)).alias("n"))
    country = countries.select(F.explode(F.array(F.lit("i94cit"), F.lit("i94res"))).alias("field"),
                               F.col("code").cast("string").alias("code"), F.col("country").alias("label"))
    known = country.unionByName(ports.select(F.lit("i94port").alias("field"), "code", F.col("city_state").alias("label")))
    problem = F.when(F.col("label").isNull(), "unknown").when(F.col("label").rlike(PLACEHOLDER_LABEL), "placeholder")
    return (counts.join(known, ["field", "code"], "left").withColumn("problem", problem)
            .where(F.col("problem").isNotNull()).select("field", "code", "label", "problem", "n"))


def monthly_flow(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Arrivals per country of residence and file month, with the change from the calendar month before.

    Every country gets every month that occurs, so the windows hold one row per month.
    """
    month = F.col("i94yr") * 12 + F.col("i94mon")
    per = (df.where(F.col("i94yr").isNotNull() & F.col("i94mon").isNotNull() & F.col("i94res").isNotNull())
           .groupBy("i94res", "i94yr", "i94mon").agg(F.coalesce(F.sum("count"), F.lit(0)).alias("arrivals")))
    months = per.agg(F.collect_set(F.struct("i94yr", "i94mon")).alias("months"))
    grid = (per.select("i94res").distinct().crossJoin(F.broadcast(months))
            .select("i94res", F.explode("months").alias("m")).select("i94res", "m.i94yr", "m.i94mon"))
    full = grid.join(per, ["i94res", "i94yr", "i94mon"], "left").fillna(0, ["arrivals"]).withColumn("__month", month)
    series = Window.partitionBy("i94res").orderBy("__month")
    previous = F.when(F.lag("__month").over(series) == F.col("__month") - 1, F.lag("arrivals").over(series))
    out = full.withColumn("previous", previous)
    return out.join(countries, out["i94res"] == countries["code"], "left").select(
        "i94yr", "i94mon", "i94res", "country", "arrivals", "previous", (F.col("arrivals") - F.col("previous")).alias("change"))


def dashboard(df: DataFrame, countries: DataFrame, ports: DataFrame, first: str, last: str, k: int = DASHBOARD_TOP) -> DataFrame:
    """All reports of a period as rows ``report, item, label, value``, from one aggregate over grouping sets."""
    def total(c: Column) -> Column:
        return F.coalesce(F.sum(F.when(c, F.col("count"))), F.lit(0)).cast("double")

    keys = ["arrdate", "i94res", "i94port", "gender"]
    d = df.where(F.col("arrdate").between(F.to_date(F.lit(first)), F.to_date(F.lit(last))))
    sets = d.groupingSets([[F.col(c)] for c in keys], *[F.col(c) for c in keys]).agg(
        F.count(F.lit(1)).cast("double").alias("n"), total(F.lit(True)).alias("total"),
        total(F.col("gender") == "M").alias("m"), total(F.col("gender") == "F").alias("f"))

    def line(report: str, item: str, value: Column, when: Column | None = None) -> Column:
        wanted = F.col(item).isNotNull() if when is None else when
        return F.when(wanted, F.struct(F.lit(report).alias("report"), F.col(item).cast("string").alias("item"), value.alias("value"),
                                       (F.col(item) if item == "i94res" else F.lit(None)).cast("bigint").alias("number")))

    lines = F.array(line("daily_arrivals", "arrdate", F.col("total")), line("top_origins", "i94res", F.col("n")),
                    line("top_ports", "i94port", F.col("n")), line("gender_gap", "i94port", F.col("m") - F.col("f")),
                    line("gender_share", "gender", F.col("total"), F.col("gender").isin("M", "F")))
    rows = sets.select(F.explode(F.array_compact(lines)).alias("r")).select("r.*")
    by_report = Window.partitionBy("report")
    rows = (rows.withColumn("place", F.row_number().over(by_report.orderBy(F.desc("value"), "number", "item")))
            .withColumn("all", F.sum("value").over(by_report))
            .where(~F.col("report").isin("top_origins", "top_ports") | (F.col("place") <= k)))
    labels = countries.select(F.lit("top_origins").alias("report"), F.col("code").cast("string").alias("item"), F.col("country").alias("label"))
    labels = labels.unionByName(ports.select(F.lit("top_ports").alias("report"), F.col("code").alias("item"), F.col("city_state").alias("label")))
    value = F.when(F.col("report") == "gender_share", F.try_divide(100 * F.col("value"), F.col("all"))).otherwise(F.col("value"))
    return rows.join(labels, ["report", "item"], "left").select("report", "item", "label", value.alias("value"))


def replace_month(spark: SparkSession, delivery: DataFrame, lake: str, year: int, month: int) -> None:
    """Puts a corrected delivery in the place of one file month; an empty delivery empties the month.

    Only the folder of that month is written, so all others stay as they are, and a repeated load changes nothing.
    Rows of other file months in the delivery are an error of the caller and left out.
    """
    rows = delivery.where((F.col("i94yr") == year) & (F.col("i94mon") == month)).drop(*PARTITION_COLUMNS)
    rows.write.mode("overwrite").parquet(f"{lake}/i94yr={year}/i94mon={month}")


# ---------------------------------------------------------------- the named jobs


def visitor_stays(spark: SparkSession, root: str) -> DataFrame:
    return stays(arrivals(spark, root), country_labels(read_label_texts(spark, root)))


def invalid_code_arrivals(spark: SparkSession, root: str) -> DataFrame:
    texts = read_label_texts(spark, root)
    return invalid_codes(arrivals(spark, root), country_labels(texts), port_labels(texts))


def monthly_migration_flow(spark: SparkSession, root: str) -> DataFrame:
    return monthly_flow(arrivals(spark, root), country_labels(read_label_texts(spark, root)))


def arrivals_dashboard_refresh(spark: SparkSession, root: str, first: str = "2016-04-01", last: str = "2016-04-30",
                               out: str | None = None) -> DataFrame:
    """Runs all reports of the period and stores them together as one table."""
    texts = read_label_texts(spark, root)
    path = out or run_dir(spark, "arrivals_dashboard")
    dashboard(arrivals(spark, root), country_labels(texts), port_labels(texts), first, last).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def lake_month_replace(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Loads the lake, then replaces file month 2016-04 by a corrected file that holds arrivals by air only."""
    path = out or run_dir(spark, "arrivals_lake_months")
    records = arrivals(spark, root)
    write_lake(spark, convert_records(read_raw_arrivals(spark, root)), path)
    replace_month(spark, records.where("i94yr = 2016 AND i94mon = 4 AND i94mode = 1"), path, 2016, 4)
    return spark.read.schema(LAKE_SCHEMA).parquet(path).select(*RAW_COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_RECORDS_AND_LABELS = f"""
WITH a AS ({CONVERTED_ARRIVALS_SQL}), c0 AS ({COUNTRY_CODES_SQL}), p0 AS ({PORT_CODES_SQL}),
c AS (SELECT TRY_CAST(code AS BIGINT) AS code, min(country) AS country FROM c0 WHERE TRY_CAST(code AS BIGINT) IS NOT NULL GROUP BY 1),
p AS (SELECT code, min(city_state) AS city_state FROM p0 GROUP BY 1)
"""

VISITOR_STAYS_SQL = f"""{_RECORDS_AND_LABELS}
SELECT i94res, min(country) AS country, count(*) AS visits, count(*) FILTER (WHERE depdate IS NULL) AS no_departure,
       avg(depdate - arrdate) AS mean_days, count(*) FILTER (WHERE depdate > dtaddto) AS overstayed
FROM a LEFT JOIN c ON c.code = a.i94res WHERE i94res IS NOT NULL GROUP BY i94res
"""

INVALID_CODE_ARRIVALS_SQL = f"""{_RECORDS_AND_LABELS},
u AS (SELECT 'i94cit' AS field, CAST(i94cit AS VARCHAR) AS code, country AS label FROM a LEFT JOIN c ON c.code = i94cit
      UNION ALL SELECT 'i94res', CAST(i94res AS VARCHAR), country FROM a LEFT JOIN c ON c.code = i94res
      UNION ALL SELECT 'i94port', i94port, city_state FROM a LEFT JOIN p ON p.code = i94port)
SELECT field, code, label, CASE WHEN label IS NULL THEN 'unknown' ELSE 'placeholder' END AS problem, count(*) AS n
FROM u WHERE code IS NOT NULL
  AND (label IS NULL OR starts_with(label, 'INVALID') OR starts_with(label, 'Collapsed') OR label LIKE 'No % Code%')
GROUP BY ALL
"""

MONTHLY_MIGRATION_FLOW_SQL = f"""{_RECORDS_AND_LABELS},
r AS (SELECT * FROM a WHERE i94yr IS NOT NULL AND i94mon IS NOT NULL AND i94res IS NOT NULL),
m AS (SELECT DISTINCT i94yr, i94mon FROM r), g AS (SELECT * FROM m, (SELECT DISTINCT i94res FROM r)),
t AS (SELECT g.i94yr, g.i94mon, g.i94res, CAST(coalesce(sum(r.count), 0) AS BIGINT) AS arrivals
      FROM g LEFT JOIN r USING (i94yr, i94mon, i94res) GROUP BY ALL)
SELECT t.i94yr, t.i94mon, t.i94res, country, t.arrivals, b.arrivals AS previous, t.arrivals - b.arrivals AS change
FROM t LEFT JOIN t b ON b.i94res = t.i94res AND b.i94yr * 12 + b.i94mon + 1 = t.i94yr * 12 + t.i94mon
LEFT JOIN c ON c.code = t.i94res
"""

ARRIVALS_DASHBOARD_SQL = f"""{_RECORDS_AND_LABELS},
d AS (SELECT * FROM a WHERE arrdate BETWEEN DATE '2016-04-01' AND DATE '2016-04-30'),
o AS (SELECT i94res, count(*) AS n FROM d WHERE i94res IS NOT NULL GROUP BY 1 ORDER BY n DESC, i94res LIMIT 10),
q AS (SELECT i94port, count(*) AS n FROM d WHERE i94port IS NOT NULL GROUP BY 1 ORDER BY n DESC, i94port LIMIT 10)
SELECT 'daily_arrivals' AS report, strftime(arrdate, '%Y-%m-%d') AS item, NULL AS label, CAST(sum(count) AS DOUBLE) AS value FROM d GROUP BY ALL
UNION ALL SELECT 'top_origins', CAST(i94res AS VARCHAR), country, CAST(n AS DOUBLE) FROM o LEFT JOIN c ON c.code = i94res
UNION ALL SELECT 'top_ports', i94port, city_state, CAST(n AS DOUBLE) FROM q LEFT JOIN p ON p.code = i94port
UNION ALL SELECT 'gender_share', gender, NULL, 100.0 * sum(count) / (SELECT sum(count) FROM d WHERE gender IN ('M', 'F'))
          FROM d WHERE gender IN ('M', 'F') GROUP BY gender
UNION ALL SELECT 'gender_gap', i94port, NULL, CAST(coalesce(sum(count) FILTER (WHERE gender = 'M'), 0)
          - coalesce(sum(count) FILTER (WHERE gender = 'F'), 0) AS DOUBLE) FROM d WHERE i94port IS NOT NULL GROUP BY i94port
"""

LAKE_MONTH_REPLACE_SQL = f"""
SELECT * FROM ({CONVERTED_ARRIVALS_SQL})
WHERE NOT coalesce(i94yr = 2016 AND i94mon = 4, false) OR coalesce(i94mode = 1, false)
"""
