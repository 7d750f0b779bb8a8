"""Helpers to compare a Spark result with a reference SQL result computed by DuckDB.

Used by the test suite: tables are registered in DuckDB as views over the same Parquet files, the
reference SQL runs there, and rows are compared as multisets with a relative tolerance on floats.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from collections.abc import Iterable, Sequence

TABLES = [
    "arrival_records", "label_texts", "price_quotes", "song_files", "play_events", "patients", "doctors",
    "accounts", "notebook_pages", "audio_clips", "landing_files",
]


def duckdb_connection(root: str, tables: Iterable[str] = TABLES):
    import os

    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = f"{root}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, digits - 1 - mag)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def normalise(rows: Iterable[Sequence], digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def compare(spark_rows: Iterable[Sequence], duck_rows: Iterable[Sequence], digits: int = 9) -> tuple[bool, str]:
    a, b = normalise(spark_rows, digits), normalise(duck_rows, digits)
    if a == b:
        return True, ""
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
