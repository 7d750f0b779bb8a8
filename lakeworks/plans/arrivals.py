"""Arrival records: typed conversion, the partitioned lake, and the lake's reports and checks.

Raw SAS extracts deliver every number as a double and dates as SAS day numbers or text. The
conversion is one ``select`` of native expressions (no Python UDF), followed by a whole-row
de-duplication. Reports that filter on converted columns get their filters pushed below the
de-duplication by Catalyst, so only matching rows are shuffled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.dates import parse_date, sas_date
from lakeworks.operators import aggregate as agg
from lakeworks.operators.intervals import shortest_intervals
from lakeworks.operators.relational import join_lookup_filter
from lakeworks.operators.tables import register_partitioned_table, replace_table
from lakeworks.plans.labels import (COUNTRY_CODES_SQL, COUNTRY_SECTION, PORT_CODES_SQL, PORT_SECTION, code_entries,
                                    country_table, port_table, read_label_files, read_label_texts)
from lakeworks.session import run_dir
from lakeworks.sources.files import sink_parquet

RAW_SCHEMA = (
    "cicid double, i94yr double, i94mon double, i94cit double, i94res double, i94port string, "
    "arrdate double, i94mode double, i94addr string, depdate double, i94bir double, i94visa double, "
    "count double, dtadfile string, visapost string, occup string, entdepa string, entdepd string, "
    "entdepu string, matflag string, biryear double, dtaddto string, gender string, insnum string, "
    "airline string, admnum double, fltno string, visatype string"
)
RAW_COLUMNS = [c.strip().split(" ")[0] for c in RAW_SCHEMA.split(",")]
INTEGER_COLUMNS = ["cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94mode", "i94bir", "i94visa", "count",
                   "biryear", "admnum"]
SAS_DATE_COLUMNS = ["arrdate", "depdate"]
LAKE_SCHEMA = (
    "cicid bigint, i94cit bigint, i94res bigint, i94port string, arrdate date, i94mode bigint, "
    "i94addr string, depdate date, i94bir bigint, i94visa bigint, count bigint, dtadfile date, "
    "visapost string, occup string, entdepa string, entdepd string, entdepu string, matflag string, "
    "biryear bigint, dtaddto date, gender string, insnum string, airline string, admnum bigint, "
    "fltno string, visatype string, i94yr bigint, i94mon bigint"
)
PARTITION_COLUMNS = ["i94yr", "i94mon"]


def read_raw_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Raw arrival records with the declared source schema (numbers as doubles)."""
    return spark.read.schema(RAW_SCHEMA).parquet(f"{root}/arrival_records.parquet")


def convert_records(raw: DataFrame) -> DataFrame:
    """Typed arrival records, columns in raw order.

    Doubles → bigint by truncation (null/NaN → null); day numbers → dates; ``dtadfile`` as
    ``yyyyMMdd``; ``dtaddto`` as ``MMddyyyy`` after padding a 7-digit value; junk → null. Strings
    keep their raw values.
    """
    out: list[Column] = []
    for c in RAW_COLUMNS:
        if c in INTEGER_COLUMNS:
            out.append(F.col(c).try_cast("bigint").alias(c))
        elif c in SAS_DATE_COLUMNS:
            out.append(sas_date(c).alias(c))
        elif c == "dtadfile":
            out.append(parse_date(c, "yyyyMMdd", digits=8).alias(c))
        elif c == "dtaddto":
            out.append(parse_date(c, "MMddyyyy", digits=8, pad_from=7).alias(c))
        else:
            out.append(F.col(c))
    return raw.select(*out)


def clean_records(raw: DataFrame) -> DataFrame:
    """Converted records with whole-row repeats collapsed."""
    return convert_records(raw).dropDuplicates()


def arrivals(spark: SparkSession, root: str) -> DataFrame:
    """The distinct converted arrival records of a data root."""
    return clean_records(read_raw_arrivals(spark, root))


def with_arrival_date(df: DataFrame) -> DataFrame:
    return df.withColumn("arrival_date", F.col("arrdate"))


def _period(df: DataFrame, first: str, last: str) -> DataFrame:
    return df.where(F.col("arrdate").between(F.to_date(F.lit(first)), F.to_date(F.lit(last))))


# ---------------------------------------------------------------- lake load

def write_lake(spark: SparkSession, records: DataFrame, path: str, table: str | None = None,
               observed: tuple[Observation, list[Column]] | None = None) -> DataFrame:
    """Writes the distinct records partitioned by file year and month (overwrite), registers the lake, reads it back.

    The read-back declares the schema so the partition columns stay bigint. ``observed`` counts what is written.
    """
    sink_parquet(records, path, partition_by=PARTITION_COLUMNS, observed=observed, distinct=True)
    if table:
        db = table.split(".")[0] if "." in table else None
        if db:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
        register_partitioned_table(spark, table, path, LAKE_SCHEMA, PARTITION_COLUMNS, replace=True)
    return spark.read.schema(LAKE_SCHEMA).parquet(path)


def arrivals_lake_load(spark: SparkSession, root: str, out: str | None = None,
                       table: str = "lake.arrivals") -> DataFrame:
    """Raw records → typed, distinct rows → Parquet partitioned by i94yr, i94mon → catalog table."""
    path = out or run_dir(spark, "arrivals_lake")
    back = write_lake(spark, convert_records(read_raw_arrivals(spark, root)), path, table)
    return back.select(*RAW_COLUMNS)


def lake_row_count_check(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Source rows, distinct converted rows and rows stored in the lake; passed when the last two agree.

    The distinct rows are counted while they are written, so the records are converted only once.
    """
    raw, written = read_raw_arrivals(spark, root), Observation()
    stored = write_lake(spark, convert_records(raw), out or run_dir(spark, "arrivals_lake_rows"),
                        observed=(written, [F.count(F.lit(1)).alias("rows")]))
    src = raw.agg(F.count(F.lit(1)).alias("source_rows"), F.lit(written.get["rows"]).cast("bigint").alias("distinct_rows"))
    return (src.crossJoin(stored.agg(F.count(F.lit(1)).alias("stored_rows")))
            .withColumn("passed", F.col("stored_rows") == F.col("distinct_rows")))


def lake_null_count_check(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-column null counts, taken while the lake is written and again after reading it back."""
    written = Observation()
    stored = write_lake(spark, convert_records(read_raw_arrivals(spark, root)), out or run_dir(spark, "arrivals_lake_nulls"),
                        observed=(written, [F.count_if(F.col(c).isNull()).alias(c) for c in RAW_COLUMNS]))
    src = spark.createDataFrame([(c, written.get[c]) for c in RAW_COLUMNS], "column_name string, source_nulls bigint")
    dst = agg.missing_profile(stored.select(*RAW_COLUMNS)).select("column_name", F.col("nulls").alias("stored_nulls"))
    return (src.join(dst, "column_name", "full")
            .withColumn("passed", F.col("source_nulls").eqNullSafe(F.col("stored_nulls"))))


# ---------------------------------------------------------------- decoded table

#: Label column, coded field and section of the label text.
CODED_FIELDS = [("citizenship", "i94cit", COUNTRY_SECTION), ("residence", "i94res", COUNTRY_SECTION), ("port", "i94port", PORT_SECTION),
                ("mode", "i94mode", "I94MODE"), ("state", "i94addr", "I94ADDR")]
#: The label text lists these codes only in a comment.
VISA_LABELS = {1: "Business", 2: "Pleasure", 3: "Student"}


def decoded(records: DataFrame, texts: DataFrame) -> DataFrame:
    """Adds the label of every coded field; a null or unlisted code gets a null label.

    Number fields match codes with the same number, text fields match exactly. Of several entries for one code in a
    section the first counts, so no record is doubled.
    """
    entries = code_entries(texts)
    out = records
    for name, field, section in CODED_FIELDS:
        code = F.col("code").try_cast("bigint") if field in INTEGER_COLUMNS else F.col("code")
        labels = (entries.where((F.col("section") == section) & code.isNotNull()).groupBy(code.alias(f"__{name}"))
                  .agg(F.min_by("label", F.struct("file_name", "line_no")).alias(name)))
        out = out.join(labels, F.col(field) == F.col(f"__{name}"), "left").drop(f"__{name}")
    visa = F.create_map(*[F.lit(x) for pair in VISA_LABELS.items() for x in pair])
    return out.withColumn("visa", F.try_element_at(visa, F.col("i94visa").cast("int")))


def arrivals_decoded(spark: SparkSession, root: str, label_files: str, out: str | None = None,
                     table: str = "lake.arrivals_decoded") -> DataFrame:
    """The distinct arrival records with all codes spelled out from the label files, stored as a catalog table."""
    rows = decoded(arrivals(spark, root), read_label_files(spark, label_files))
    return replace_table(spark, rows, table, out or run_dir(spark, "arrivals_decoded"), uuid.uuid4().hex)


# ---------------------------------------------------------------- profiles and rule checks

def arrivals_missing_profile(spark: SparkSession, root: str) -> DataFrame:
    return agg.missing_profile(read_raw_arrivals(spark, root))


def check_table(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """``(rule, violations, passed)``: predicate rules count failing rows, plus duplicate and
    incomplete-row rules. One aggregate pass for the predicates, one distinct count."""
    preds = [F.count_if(~F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()]
    incomplete = F.count_if(F.greatest(*[F.col(f"`{c}`").isNull() for c in df.columns]))
    base = df.agg(*preds, incomplete.alias("no_incomplete_rows"), F.count(F.lit(1)).alias("__rows"))
    distinct_n = df.distinct().agg(F.count(F.lit(1)).alias("__distinct"))
    wide = base.crossJoin(distinct_n).withColumn("no_duplicate_rows", F.col("__rows") - F.col("__distinct"))
    names = [*rules.keys(), "no_duplicate_rows", "no_incomplete_rows"]
    stack = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
    out = wide.selectExpr(f"stack({len(names)}, {stack}) AS (rule, violations)")
    return out.withColumn("passed", F.col("violations") == 0)


def arrival_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Year rule, duplicate rows and incomplete rows over the raw records."""
    raw = read_raw_arrivals(spark, root)
    return check_table(raw, {"year_is_2016": F.col("i94yr") == 2016})


# ---------------------------------------------------------------- reports

def daily_totals(df: DataFrame, first: str, last: str) -> DataFrame:
    """Sum of ``count`` per arrival date in the period, in date order; empty days absent."""
    d = _period(df, first, last)
    return (d.groupBy(F.col("arrdate").alias("arrival_date"))
            .agg(F.sum("count").cast("bigint").alias("total")).orderBy("arrival_date"))


def top_origins(df: DataFrame, countries: DataFrame, first: str, last: str, k: int = 10) -> DataFrame:
    """The k residence codes with most rows in the period, labelled with the country name.

    Aggregate and top-k run before the join, so the join sees only k rows; the label table is
    de-duplicated per code (first label in text order when a code repeats).
    """
    counts = _period(df, first, last).groupBy(F.col("i94res").alias("code")).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc_nulls_first("code")).limit(k)
    labels = (countries.select(F.col("code").try_cast("bigint").alias("code"), "country")
              .where(F.col("code").isNotNull()).groupBy("code").agg(F.min("country").alias("country")))
    return (top.join(labels, "code", "left")
            .select("code", "country", "n").orderBy(F.desc("n"), F.asc_nulls_first("code")))


def top_ports(df: DataFrame, ports: DataFrame, first: str, last: str, k: int = 10) -> DataFrame:
    """The k port codes with most rows in the period, labelled with city and state."""
    counts = _period(df, first, last).groupBy(F.col("i94port").alias("code")).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc_nulls_first("code")).limit(k)
    labels = ports.groupBy("code").agg(F.min_by(F.struct("city", "state"), F.col("city_state")).alias("l"))
    return (top.join(labels, "code", "left")
            .select("code", F.col("l.city").alias("city"), F.col("l.state").alias("state"), "n")
            .orderBy(F.desc("n"), F.asc_nulls_first("code")))


def city_daily(df: DataFrame, ports: DataFrame, text: str, first: str, last: str) -> DataFrame:
    """Daily row counts over every port whose city contains ``text`` (a semi join, no collect)."""
    matched = join_lookup_filter(_period(df, first, last), ports, "i94port", "code", F.col("city").contains(text))
    return matched.groupBy(F.col("arrdate").alias("arrival_date")).agg(F.count(F.lit(1)).alias("n"))


def category_share(df: DataFrame, col: str, values: tuple[str, ...] = ("M", "F")) -> DataFrame:
    """Sum of ``count`` per category among ``values``, as a percentage of their combined sum."""
    d = df.where(F.col(col).isin(list(values)))
    per = d.groupBy(F.col(col).alias(col)).agg(F.sum("count").cast("bigint").alias("total"))
    allv = per.agg(F.sum("total").alias("__all"))
    return (per.crossJoin(F.broadcast(allv))
            .select(col, "total", (F.lit(100.0) * F.col("total") / F.col("__all")).alias("share")))


def category_gap(df: DataFrame, key: str, col: str, k: int = 50) -> DataFrame:
    """F and M sums per key (0 when absent), gap = m − f, top k by m then key."""
    f = F.sum(F.when(F.col(col) == "F", F.col("count")).otherwise(0)).cast("bigint")
    m = F.sum(F.when(F.col(col) == "M", F.col("count")).otherwise(0)).cast("bigint")
    per = df.groupBy(key).agg(f.alias("f"), m.alias("m")).withColumn("gap", F.col("m") - F.col("f"))
    return per.orderBy(F.desc("m"), F.asc_nulls_first(key)).limit(k).select(key, "f", "m", "gap")


def most_visited(df: DataFrame, year: int | None = None, month: int | None = None,
                 start: str | None = None, end: str | None = None, date_col: str = "dtadfile") -> DataFrame:
    """``Total_Visitors`` per port for a file year, a file month, or a date range on ``date_col``.

    The year/month form filters the partition columns, so on the lake only those folders are read.
    Mixing the two forms is an error.
    """
    by_file = year is not None or month is not None
    by_range = start is not None or end is not None
    if by_file == by_range or (by_range and (start is None or end is None)):
        raise ValueError("give year (and optionally month), or both start and end")
    if by_file:
        cond = F.lit(True)
        if year is not None:
            cond = cond & (F.col("i94yr") == year)
        if month is not None:
            cond = cond & (F.col("i94mon") == month)
        d = df.where(cond)
    else:
        d = df.where(F.col(date_col).between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    return (d.groupBy("i94port").agg(F.sum("count").cast("bigint").alias("Total_Visitors"))
            .orderBy(F.desc("Total_Visitors"), F.asc_nulls_first("i94port")))


def port_day_matrix(df: DataFrame, first: str, last: str, ports: list[str] | None = None) -> tuple[DataFrame, list]:
    """Port × day sums with gaps as 0, and the days. Only days with data, at most the period's length, are columns.

    A period without data gives an empty matrix. The sums are stored once, as both days and matrix are read from them.
    """
    d = _period(df, first, last)
    if ports is not None:
        d = d.where(F.col("i94port").isin(ports))
    path = run_dir(df.sparkSession, "port_days")
    d.groupBy("i94port", "arrdate").agg(F.sum("count").cast("bigint").alias("total")).write.parquet(path)
    daily = df.sparkSession.read.schema("i94port string, arrdate date, total bigint").parquet(path)
    days = [r[0] for r in daily.select("arrdate").distinct().orderBy("arrdate").collect()]
    sums = [F.coalesce(F.sum(F.when(F.col("arrdate") == F.lit(day), F.col("total"))), F.lit(0)).alias(str(day)) for day in days]
    return daily.groupBy("i94port").agg(*sums) if days else daily.select("i94port"), days


def port_day_totals(spark: SparkSession, root: str, first: str = "2016-04-20", last: str = "2016-04-25",
                    ports: list[str] | None = None, out: str | None = None) -> DataFrame:
    """Writes the port × day matrix as a table and returns each port's totals aligned with the list of days."""
    wide, days = port_day_matrix(arrivals(spark, root), first, last, ports)
    path = out or run_dir(spark, "port_day_matrix")
    wide.write.parquet(path)
    dates = F.array(*[F.lit(day) for day in days]).cast("array<date>")
    totals = F.array(*[F.col(f"`{day}`") for day in days]).cast("array<bigint>")
    return spark.read.schema(wide.schema).parquet(path).select("i94port", dates.alias("days"), totals.alias("totals"))


def port_moving_average(df: DataFrame, preceding: int = 5) -> DataFrame:
    """Daily totals per port and their mean over the port's current and previous five data days.

    The daily aggregate runs first, so each port's window holds at most one row per calendar day
    however many records the port has.
    """
    from pyspark.sql import Window

    daily = (df.where(F.col("arrdate").isNotNull())
             .groupBy("i94port", F.col("arrdate").alias("arrival_date"))
             .agg(F.sum("count").cast("bigint").alias("total")))
    w = Window.partitionBy("i94port").orderBy("arrival_date").rowsBetween(-preceding, 0)
    return daily.withColumn("ma6", F.avg("total").over(w))


def port_main_season(spark: SparkSession, root: str) -> DataFrame:
    """Per port the shortest run of days that brings half of its arrivals; ``total`` counts all of them."""
    dated = arrivals(spark, root).where(F.col("arrdate").isNotNull())
    daily = dated.groupBy("i94port", F.unix_date("arrdate").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    season = shortest_intervals(daily, ["i94port"], "day", "n", 0.5)
    return season.select("i94port", F.date_from_unix_date("first").alias("first_day"), F.date_from_unix_date("last").alias("last_day"),
                         (F.col("last") - F.col("first") + 1).alias("days"), F.col("inside").alias("arrivals"), "total")


def age_quartiles_approx(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate age quartiles per port with a bounded sketch per group (rank error ≤ 1/accuracy)."""
    d = df.where(F.col("i94bir").isNotNull())
    q = F.percentile_approx(F.col("i94bir").cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    per = d.groupBy("i94port").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per.select("i94port", "n", F.get("q", 0).alias("q1"), F.get("q", 1).alias("median"),
                      F.get("q", 2).alias("q3"))


def record_page(df: DataFrame, offset: int = 100, n: int = 20) -> DataFrame:
    """One page of records ordered by cicid and then every other column (nulls first)."""
    order = [F.col(c).asc_nulls_first() for c in RAW_COLUMNS]
    page = df.orderBy(*order).offset(offset).limit(n)
    return page.select("cicid", "i94port", F.col("arrdate").alias("arrival_date"), "i94res")


# ---------------------------------------------------------------- the named jobs

def _countries(spark: SparkSession, root: str) -> DataFrame:
    return country_table(read_label_texts(spark, root))


def _ports(spark: SparkSession, root: str) -> DataFrame:
    return port_table(read_label_texts(spark, root))


def top_origin_countries(spark: SparkSession, root: str) -> DataFrame:
    return top_origins(arrivals(spark, root), _countries(spark, root), "2016-01-01", "2016-06-30", 10)


def top_arrival_ports(spark: SparkSession, root: str) -> DataFrame:
    return top_ports(arrivals(spark, root), _ports(spark, root), "2016-01-01", "2016-06-30", 10)


def city_daily_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return city_daily(arrivals(spark, root), _ports(spark, root), "TOR", "2016-03-01", "2016-03-31")


def gender_share(spark: SparkSession, root: str) -> DataFrame:
    return category_share(arrivals(spark, root), "gender", ("M", "F"))


def port_gender_gap(spark: SparkSession, root: str) -> DataFrame:
    return category_gap(arrivals(spark, root), "i94port", "gender", 50)


def most_visited_ports(spark: SparkSession, root: str) -> DataFrame:
    return most_visited(arrivals(spark, root), year=2016, month=4)


def port_arrivals_moving_average(spark: SparkSession, root: str) -> DataFrame:
    return port_moving_average(arrivals(spark, root))


def arrival_age_quartiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return age_quartiles_approx(arrivals(spark, root))


def arrival_record_page(spark: SparkSession, root: str) -> DataFrame:
    return record_page(arrivals(spark, root), 100, 20)


def arrivals_country_keys(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals joined to country labels on differently named keys; both keys kept."""
    left = arrivals(spark, root).select("cicid", "i94res")
    right = _countries(spark, root).withColumn("__k", F.col("code").try_cast("bigint"))
    j = left.join(right, left["i94res"] == right["__k"], "inner")
    return j.select("cicid", "i94res", "code", "country")


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# The same results stated in plain SQL over the raw tables, used by the test suite as an oracle.

CONVERTED_ARRIVALS_SQL = """
SELECT DISTINCT
  TRY_CAST(trunc(cicid) AS BIGINT) AS cicid, TRY_CAST(trunc(i94yr) AS BIGINT) AS i94yr,
  TRY_CAST(trunc(i94mon) AS BIGINT) AS i94mon, TRY_CAST(trunc(i94cit) AS BIGINT) AS i94cit,
  TRY_CAST(trunc(i94res) AS BIGINT) AS i94res, i94port,
  DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS arrdate,
  TRY_CAST(trunc(i94mode) AS BIGINT) AS i94mode, i94addr,
  DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER) AS depdate,
  TRY_CAST(trunc(i94bir) AS BIGINT) AS i94bir, TRY_CAST(trunc(i94visa) AS BIGINT) AS i94visa,
  TRY_CAST(trunc(count) AS BIGINT) AS count,
  CASE WHEN regexp_full_match(dtadfile, '[0-9]{8}') THEN CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) END AS dtadfile,
  visapost, occup, entdepa, entdepd, entdepu, matflag,
  TRY_CAST(trunc(biryear) AS BIGINT) AS biryear,
  CASE WHEN regexp_full_match(CASE WHEN length(dtaddto) = 7 THEN '0' || dtaddto ELSE dtaddto END, '[0-9]{8}')
       THEN CAST(try_strptime(CASE WHEN length(dtaddto) = 7 THEN '0' || dtaddto ELSE dtaddto END, '%m%d%Y') AS DATE)
  END AS dtaddto,
  gender, insnum, airline, TRY_CAST(trunc(admnum) AS BIGINT) AS admnum, fltno, visatype
FROM arrival_records
"""

TOP_ORIGIN_COUNTRIES_SQL = """
WITH a AS ({arrivals}), c AS ({countries}),
lab AS (SELECT TRY_CAST(code AS BIGINT) AS code, min(country) AS country FROM c
        WHERE TRY_CAST(code AS BIGINT) IS NOT NULL GROUP BY 1),
g AS (SELECT i94res AS code, count(*) AS n FROM a
      WHERE arrdate BETWEEN DATE '2016-01-01' AND DATE '2016-06-30' GROUP BY 1
      ORDER BY n DESC, code NULLS FIRST LIMIT 10)
SELECT g.code, lab.country, CAST(g.n AS BIGINT) AS n FROM g LEFT JOIN lab USING (code)
ORDER BY n DESC, code NULLS FIRST
"""

TOP_ARRIVAL_PORTS_SQL = """
WITH a AS ({arrivals}), p AS ({ports}),
lab AS (SELECT code, arg_min(city, city_state) AS city, arg_min(state, city_state) AS state FROM p GROUP BY code),
g AS (SELECT i94port AS code, count(*) AS n FROM a
      WHERE arrdate BETWEEN DATE '2016-01-01' AND DATE '2016-06-30' GROUP BY 1
      ORDER BY n DESC, code NULLS FIRST LIMIT 10)
SELECT g.code, lab.city, lab.state, CAST(g.n AS BIGINT) AS n FROM g LEFT JOIN lab USING (code)
ORDER BY n DESC, code NULLS FIRST
"""

CITY_DAILY_ARRIVALS_SQL = """
WITH a AS ({arrivals}), p AS ({ports})
SELECT arrdate AS arrival_date, CAST(count(*) AS BIGINT) AS n FROM a
WHERE arrdate BETWEEN DATE '2016-03-01' AND DATE '2016-03-31'
  AND i94port IN (SELECT code FROM p WHERE contains(city, 'TOR'))
GROUP BY 1
"""

GENDER_SHARE_SQL = f"""
WITH a AS ({CONVERTED_ARRIVALS_SQL}),
g AS (SELECT gender, CAST(sum(count) AS BIGINT) AS total FROM a WHERE gender IN ('M', 'F') GROUP BY 1)
SELECT gender, total, 100.0 * total / (SELECT sum(total) FROM g) AS share FROM g
"""

PORT_GENDER_GAP_SQL = f"""
WITH a AS ({CONVERTED_ARRIVALS_SQL}),
g AS (SELECT i94port,
             CAST(coalesce(sum(CASE WHEN gender = 'F' THEN count ELSE 0 END), 0) AS BIGINT) AS f,
             CAST(coalesce(sum(CASE WHEN gender = 'M' THEN count ELSE 0 END), 0) AS BIGINT) AS m
      FROM a GROUP BY 1)
SELECT i94port, f, m, m - f AS gap FROM g ORDER BY m DESC, i94port NULLS FIRST LIMIT 50
"""

MOST_VISITED_PORTS_SQL = f"""
WITH a AS ({CONVERTED_ARRIVALS_SQL})
SELECT i94port, CAST(sum(count) AS BIGINT) AS Total_Visitors FROM a
WHERE i94yr = 2016 AND i94mon = 4 GROUP BY 1 ORDER BY Total_Visitors DESC, i94port NULLS FIRST
"""

PORT_ARRIVALS_MOVING_AVERAGE_SQL = f"""
WITH a AS ({CONVERTED_ARRIVALS_SQL}),
d AS (SELECT i94port, arrdate AS arrival_date, CAST(sum(count) AS BIGINT) AS total FROM a
      WHERE arrdate IS NOT NULL GROUP BY 1, 2)
SELECT i94port, arrival_date, total,
       avg(total) OVER (PARTITION BY i94port ORDER BY arrival_date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS ma6
FROM d
"""

ARRIVAL_RECORD_PAGE_SQL = f"""
WITH a AS ({CONVERTED_ARRIVALS_SQL})
SELECT cicid, i94port, arrdate AS arrival_date, i94res FROM a
ORDER BY {", ".join(f"{c} NULLS FIRST" for c in RAW_COLUMNS)}
LIMIT 20 OFFSET 100
"""

ARRIVALS_COUNTRY_KEYS_SQL = """
WITH a AS ({arrivals}), c AS ({countries})
SELECT a.cicid, a.i94res, c.code, c.country FROM a JOIN c ON a.i94res = TRY_CAST(c.code AS BIGINT)
"""

ARRIVALS_MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
    + (f"CAST(count(*) FILTER (WHERE isnan({c})) AS BIGINT)" if c not in (
        "i94port", "i94addr", "dtadfile", "visapost", "occup", "entdepa", "entdepd", "entdepu", "matflag",
        "dtaddto", "gender", "insnum", "airline", "fltno", "visatype") else "CAST(0 AS BIGINT)")
    + " AS nans, "
    + f"CAST(count(*) - count(*) FILTER (WHERE {c} IS NULL) - "
    + (f"count(*) FILTER (WHERE isnan({c}))" if c not in (
        "i94port", "i94addr", "dtadfile", "visapost", "occup", "entdepa", "entdepd", "entdepu", "matflag",
        "dtaddto", "gender", "insnum", "airline", "fltno", "visatype") else "0")
    + f" AS BIGINT) AS present FROM arrival_records"
    for c in RAW_COLUMNS
)

ARRIVAL_QUALITY_RULES_SQL = f"""
SELECT rule, violations, violations = 0 AS passed FROM (
SELECT 'year_is_2016' AS rule, CAST(count(*) FILTER (WHERE i94yr IS NULL OR i94yr <> 2016) AS BIGINT) AS violations
FROM arrival_records
UNION ALL
SELECT 'no_duplicate_rows', CAST((SELECT count(*) FROM arrival_records)
                                 - (SELECT count(*) FROM (SELECT DISTINCT * FROM arrival_records)) AS BIGINT)
UNION ALL
SELECT 'no_incomplete_rows', CAST(count(*) FILTER (WHERE {" OR ".join(f"{c} IS NULL" for c in RAW_COLUMNS)}) AS BIGINT)
FROM arrival_records)
"""

LAKE_ROW_COUNT_CHECK_SQL = f"""
SELECT CAST((SELECT count(*) FROM arrival_records) AS BIGINT) AS source_rows,
       CAST((SELECT count(*) FROM ({CONVERTED_ARRIVALS_SQL})) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM ({CONVERTED_ARRIVALS_SQL})) AS BIGINT) AS stored_rows,
       TRUE AS passed
"""

LAKE_NULL_COUNT_CHECK_SQL = f"""
WITH a AS ({CONVERTED_ARRIVALS_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS source_nulls, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS stored_nulls, TRUE AS passed FROM a"
    for c in RAW_COLUMNS)

ARRIVALS_LAKE_LOAD_SQL = CONVERTED_ARRIVALS_SQL

_PARTS = {"arrivals": CONVERTED_ARRIVALS_SQL, "countries": COUNTRY_CODES_SQL, "ports": PORT_CODES_SQL}
TOP_ORIGIN_COUNTRIES_SQL = TOP_ORIGIN_COUNTRIES_SQL.format(**_PARTS)
TOP_ARRIVAL_PORTS_SQL = TOP_ARRIVAL_PORTS_SQL.format(**_PARTS)
CITY_DAILY_ARRIVALS_SQL = CITY_DAILY_ARRIVALS_SQL.format(**_PARTS)
ARRIVALS_COUNTRY_KEYS_SQL = ARRIVALS_COUNTRY_KEYS_SQL.format(**_PARTS)

PORT_DAY_TOTALS_SQL = f"""
WITH a AS (SELECT * FROM ({CONVERTED_ARRIVALS_SQL}) WHERE arrdate BETWEEN DATE '2016-04-20' AND DATE '2016-04-25'),
d AS (SELECT DISTINCT arrdate AS day FROM a), p AS (SELECT DISTINCT i94port FROM a),
t AS (SELECT i94port, arrdate AS day, sum(count) AS total FROM a GROUP BY ALL)
SELECT p.i94port, list(d.day ORDER BY d.day) AS days, list(CAST(coalesce(t.total, 0) AS BIGINT) ORDER BY d.day) AS totals
FROM p CROSS JOIN d LEFT JOIN t ON t.i94port IS NOT DISTINCT FROM p.i94port AND t.day = d.day GROUP BY p.i94port
"""
