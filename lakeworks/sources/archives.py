"""Zipped CSV: read ``.zip`` archives of CSV files straight into typed rows.

Spark reads gzip and bzip2 text natively but not zip. Each archive is loaded as one binary row
(never split across tasks); a Python task streams its members line by line, yielding bounded
batches, so an archive is never expanded whole in memory. Parsing of the lines into the declared
schema happens in the JVM with ``from_csv``.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES_PER_BATCH = 10_000


def _archive_lines(header: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                paths, members, lines = [], [], []
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for info in archive.infolist():
                        if info.is_dir():
                            continue
                        with archive.open(info) as raw:
                            text = io.TextIOWrapper(raw, encoding="utf-8", newline="")
                            for i, line in enumerate(text):
                                if header and i == 0:
                                    continue
                                line = line.rstrip("\r\n")
                                if not line:
                                    continue
                                paths.append(path)
                                members.append(info.filename)
                                lines.append(line)
                                if len(lines) >= LINES_PER_BATCH:
                                    yield pd.DataFrame({"archive": paths, "member": members, "line": lines})
                                    paths, members, lines = [], [], []
                if lines:
                    yield pd.DataFrame({"archive": paths, "member": members, "line": lines})
    return run


def read_zipped_csv(spark: SparkSession, path: str, schema: str, header: bool = True) -> DataFrame:
    """Rows of every CSV member of every ``*.zip`` under ``path``, with ``archive`` and ``member``."""
    archives = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip")
                .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    lines = archives.mapInPandas(_archive_lines(header), "archive string, member string, line string")
    parsed = lines.select("archive", "member", F.from_csv("line", schema).alias("r"))
    return parsed.select("r.*", "archive", "member")
