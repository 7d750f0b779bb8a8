"""Bulk copy between tables and delimited text, all or nothing.

The text has one record per line, and no line holds more than one. Inside a field the delimiter, line breaks and the
backslash are escaped by a backslash, and ``\\N`` alone stands for null, so an empty field is empty text. As no field
spans two lines, Spark splits files of any size over many tasks.

A copy reads every record strictly: the number of fields must be right and each value must fit its column. It writes
to a staged folder that readers do not see and publishes it by one rename. A bad record fails the job before that.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.ordering import surrogate_key
from lakeworks.sources.files import path_exists, publish_folder

NULL = r"\N"
#: Characters that are written as a backslash and a letter.
ESCAPES = {"\n": "n", "\r": "r", "\t": "t", "\b": "b", "\f": "f", "\v": "v"}


def copy_out(df: DataFrame, path: str, sep: str = ",") -> str:
    """Writes all rows as delimited text without a header, in the order of the columns."""
    def field(name: str) -> Column:
        text = F.replace(F.col(f"`{name}`").cast("string"), F.lit("\\"), F.lit("\\\\"))
        for char, letter in {**ESCAPES, sep: sep}.items():
            text = F.replace(text, F.lit(char), F.lit(f"\\{letter}"))
        return F.coalesce(text, F.lit(NULL))

    df.select(F.concat_ws(sep, *map(field, df.columns)).alias("line")).write.text(path)
    return path


def _unescaped(field: Column) -> Column:
    """The text of a field. Escaped backslashes cut it into parts, so that in each part every backslash escapes one character."""
    def part(text: Column) -> Column:
        for char, letter in ESCAPES.items():
            text = F.replace(text, F.lit(f"\\{letter}"), F.lit(char))
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    parts = F.transform(F.split(field, r"\\\\"), part)
    return F.when(field != NULL, F.array_join(parts, "\\"))


def read_copy_text(spark: SparkSession, path: str, columns: Sequence[tuple[str, str]], sep: str = ",") -> DataFrame:
    """The records of delimited text as typed columns, given as names and types; fails at the first bad record."""
    mark = re.escape(sep)
    line = F.regexp_replace("value", "\r$", "")
    # With the delimiter in front of the first field as well, every field is a delimiter and what follows it.
    found = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(rf"(?s){mark}([^{mark}\\]*+(?:\\.[^{mark}\\]*+)*+)"), F.lit(1))
    whole = F.length(F.array_join(found, sep)) == F.length(line)
    bad = lambda why: F.raise_error(F.concat(F.lit(f"bulk copy: {why} in the record: "), F.substring("value", 1, 200)))
    fields = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.when(whole & (F.size(found) == len(columns)), found).otherwise(bad(f"not {len(columns)} fields")).alias("fields"))
    texts = fields.select("value", *[_unescaped(F.col("fields")[i]).alias(name) for i, (name, _) in enumerate(columns)])
    typed = [F.col(name) if kind == "string" else
             F.when(F.col(name).isNull() | F.col(name).try_cast(kind).isNotNull(), F.col(name).try_cast(kind))
             .otherwise(bad(f"{name} is no {kind}")).alias(name) for name, kind in columns]
    return texts.select(*typed)


def copied_rows(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All rows that copies have published to the folder ``table``; none if there was no copy yet."""
    empty = spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).select(*empty.columns) if path_exists(spark, table) else empty


def bulk_copy(spark: SparkSession, path: str, table: str, schema: str, columns: Sequence[str], identity: str | None = None,
              sep: str = ",") -> DataFrame:
    """Appends the records of the text under ``path`` to the folder ``table`` and returns the whole table.

    ``schema`` lists the table's columns and types, ``columns`` names those that the fields of a record fill; all
    others become null. The ``identity`` column numbers the rows on from those already there, without gaps. The
    folder of a copy bears its first number, so of two copies at the same time one fails.
    """
    types = dict(spark.createDataFrame([], schema).dtypes)
    rows = read_copy_text(spark, path, [(c, types[c]) for c in columns], sep)
    name = uuid.uuid4().hex
    if identity:
        last = copied_rows(spark, table, schema).agg(F.max(identity)).first()[0]
        first = 0 if last is None else last + 1
        rows, name = surrogate_key(rows, None, col=identity, start=first), f"{first:020d}"
    staged = f"{table}/_staged-{uuid.uuid4().hex}"
    rows.select(*[F.col(c).cast(t) if c in rows.columns else F.lit(None).cast(t).alias(c) for c, t in types.items()]).write.parquet(staged)
    if not spark.read.schema(schema).parquet(staged).isEmpty():
        publish_folder(spark, staged, f"{table}/copy={name}")
    return copied_rows(spark, table, schema)
