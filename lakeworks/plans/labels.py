"""Code tables cut out of the label description text.

The label text is a SAS format file: sections open with a comment ``/* NAME - … */`` and close at
the first ``;``; inside, lines ``CODE = 'LABEL'`` map a code to its label. The whole file is one row;
it is split into lines once and every later step (section tagging, entry parsing, the city/state
split) is a native expression or a window over the lines of one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.session import run_dir
from lakeworks.sources.files import sink_json

# A section comment: "/* NAME - description */"; NAME is what precedes the first " -".
SECTION_START = r"^\s*/\*\s*(.*?)\s+-"
# An entry: bare digits or a quoted code, '=' with any blanks or tabs, a quoted label, optional ';'.
ENTRY = r"^\s*([0-9]+|'[^']*')\s*=\s*'(.*)'\s*;?\s*$"

COUNTRY_SECTION = "I94CIT & I94RES"
PORT_SECTION = "I94PORT"


def read_label_texts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/label_texts.parquet").select("file_name", "content")


def read_label_files(spark: SparkSession, path: str) -> DataFrame:
    """Label files below ``path``, each whole file as one row; ``file_name`` holds its full path."""
    files = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    return files.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content"))


def label_lines(texts: DataFrame) -> DataFrame:
    """One row per line: file_name, line number, text; CR LF and LF both end a line."""
    return texts.select("file_name", F.posexplode(F.split("content", r"\r?\n")).alias("line_no", "line"))


def code_entries(texts: DataFrame) -> DataFrame:
    """All ``(file_name, section, code, label)`` entries of every closed section.

    A section runs from its comment line to the first line holding ``;``. When another section
    comment or the end of the text comes first, the section yields nothing.
    """
    ln = label_lines(texts)
    name = F.regexp_extract("line", SECTION_START, 1)
    is_start = F.col("line").rlike(SECTION_START)
    ln = ln.withColumn("start_no", F.when(is_start, F.col("line_no"))).withColumn(
        "sec_name", F.when(is_start, F.trim(name)))
    w = Window.partitionBy("file_name").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    ln = ln.withColumn("sec_no", F.last("start_no", ignorenulls=True).over(w)).withColumn(
        "section", F.last("sec_name", ignorenulls=True).over(w))
    ln = ln.where(F.col("sec_no").isNotNull())
    sec = Window.partitionBy("file_name", "sec_no")
    has_semi = F.col("line").contains(";") & (F.col("line_no") > F.col("sec_no"))
    ln = ln.withColumn("end_no", F.min(F.when(has_semi, F.col("line_no"))).over(sec))
    body = ln.where((F.col("line_no") > F.col("sec_no")) & (F.col("line_no") <= F.col("end_no")))
    entries = body.where(F.col("line").rlike(ENTRY))
    raw_code = F.regexp_extract("line", ENTRY, 1)
    code = F.trim(F.regexp_replace(raw_code, "'", ""))
    label = F.trim(F.replace(F.regexp_extract("line", ENTRY, 2), F.lit("''"), F.lit("'")))
    return entries.select("file_name", "section", code.alias("code"), label.alias("label"),
                          raw_code.startswith("'").alias("quoted"), "line_no")


def country_table(texts: DataFrame) -> DataFrame:
    """``(code, country)`` from the citizenship and residence section; codes are bare digits."""
    e = code_entries(texts).where((F.col("section") == COUNTRY_SECTION) & ~F.col("quoted"))
    return e.select("code", F.col("label").alias("country"))


def port_table(texts: DataFrame) -> DataFrame:
    """``(code, city_state, city, state)``; split at the last comma, state null without a comma."""
    e = code_entries(texts).where((F.col("section") == PORT_SECTION) & F.col("quoted"))
    cs = F.col("label")
    has_comma = cs.contains(",")
    city = F.when(has_comma, F.trim(F.regexp_extract(cs, r"^(.*),", 1))).otherwise(cs)
    state = F.when(has_comma, F.trim(F.regexp_extract(cs, r",([^,]*)$", 1)))
    return e.select("code", cs.alias("city_state"), city.alias("city"), state.alias("state"))


# ---------------------------------------------------------------- jobs

def country_codes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Country code table, written as JSON Lines and read back."""
    path = out or run_dir(spark, "country_codes")
    sink_json(country_table(read_label_texts(spark, root)), path)
    return spark.read.schema("code string, country string").json(path)


def port_codes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Port code table with city and state, written as JSON Lines and read back."""
    path = out or run_dir(spark, "port_codes")
    sink_json(port_table(read_label_texts(spark, root)), path)
    return spark.read.schema("code string, city_state string, city string, state string").json(path)


def code_tables_extract(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every section's entries; one JSON Lines folder per section (``section=NAME``)."""
    path = out or run_dir(spark, "code_tables")
    entries = code_entries(read_label_texts(spark, root)).select("file_name", "section", "code", "label")
    entries.write.mode("overwrite").partitionBy("section").json(path)
    back = spark.read.schema("file_name string, code string, label string, section string").json(path)
    return back.select("file_name", "section", "code", "label")


COUNTRY_CODES_SQL = r"""
WITH lines AS (
  SELECT file_name, generate_subscripts(string_split_regex(content, '\r?\n'), 1) AS line_no,
         unnest(string_split_regex(content, '\r?\n')) AS line
  FROM label_texts
), starts AS (
  SELECT file_name, line_no, trim(regexp_extract(line, '^\s*/\*\s*(.*?)\s+-', 1)) AS section
  FROM lines WHERE regexp_matches(line, '^\s*/\*\s*(.*?)\s+-')
), spans AS (
  SELECT s.file_name, s.section, s.line_no AS start_no,
         lead(s.line_no) OVER (PARTITION BY s.file_name ORDER BY s.line_no) AS next_no
  FROM starts s
), ends AS (
  SELECT sp.file_name, sp.section, sp.start_no,
         (SELECT min(l.line_no) FROM lines l WHERE l.file_name = sp.file_name AND l.line_no > sp.start_no
            AND l.line LIKE '%;%' AND (sp.next_no IS NULL OR l.line_no < sp.next_no)) AS end_no
  FROM spans sp
)
SELECT trim(regexp_extract(l.line, '^\s*([0-9]+)\s*=\s*''(.*)''\s*;?\s*$', 1)) AS code,
       trim(replace(regexp_extract(l.line, '^\s*([0-9]+)\s*=\s*''(.*)''\s*;?\s*$', 2), '''''', '''')) AS country
FROM ends e JOIN lines l ON l.file_name = e.file_name AND l.line_no > e.start_no AND l.line_no <= e.end_no
WHERE e.section = 'I94CIT & I94RES' AND regexp_matches(l.line, '^\s*([0-9]+)\s*=\s*''(.*)''\s*;?\s*$')
"""

PORT_CODES_SQL = r"""
WITH lines AS (
  SELECT file_name, generate_subscripts(string_split_regex(content, '\r?\n'), 1) AS line_no,
         unnest(string_split_regex(content, '\r?\n')) AS line
  FROM label_texts
), starts AS (
  SELECT file_name, line_no, trim(regexp_extract(line, '^\s*/\*\s*(.*?)\s+-', 1)) AS section
  FROM lines WHERE regexp_matches(line, '^\s*/\*\s*(.*?)\s+-')
), spans AS (
  SELECT s.file_name, s.section, s.line_no AS start_no,
         lead(s.line_no) OVER (PARTITION BY s.file_name ORDER BY s.line_no) AS next_no
  FROM starts s
), ends AS (
  SELECT sp.file_name, sp.section, sp.start_no,
         (SELECT min(l.line_no) FROM lines l WHERE l.file_name = sp.file_name AND l.line_no > sp.start_no
            AND l.line LIKE '%;%' AND (sp.next_no IS NULL OR l.line_no < sp.next_no)) AS end_no
  FROM spans sp
), e AS (
  SELECT trim(regexp_extract(l.line, '^\s*''([^'']*)''\s*=\s*''(.*)''\s*;?\s*$', 1)) AS code,
         trim(replace(regexp_extract(l.line, '^\s*''([^'']*)''\s*=\s*''(.*)''\s*;?\s*$', 2), '''''', '''')) AS city_state
  FROM ends e JOIN lines l ON l.file_name = e.file_name AND l.line_no > e.start_no AND l.line_no <= e.end_no
  WHERE e.section = 'I94PORT' AND regexp_matches(l.line, '^\s*''([^'']*)''\s*=\s*''(.*)''\s*;?\s*$')
)
SELECT code, city_state,
       CASE WHEN city_state LIKE '%,%' THEN trim(regexp_extract(city_state, '^(.*),', 1)) ELSE city_state END AS city,
       CASE WHEN city_state LIKE '%,%' THEN trim(regexp_extract(city_state, ',([^,]*)$', 1)) END AS state
FROM e
"""
