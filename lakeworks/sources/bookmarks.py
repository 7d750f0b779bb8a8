"""Bookmarks: which files of a folder a job has already loaded.

A job lists its source folder without opening the files, takes those that its bookmark lacks, and enters them once
their rows are stored. A run that fails before that leaves no entry, so the next one takes the same files again. A
file that was delivered again, with another size or time, counts as new.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.sources.files import path_exists
from lakeworks.sources.inventory import file_inventory

FILE_SCHEMA = "path string, size_bytes bigint, modified_at timestamp"


@dataclass(frozen=True)
class Bookmark:
    """The record of loaded files in the folder ``path``, one entry per run; entries may hold more columns than the files'."""

    spark: SparkSession
    path: str
    schema: str = FILE_SCHEMA

    def files(self) -> DataFrame:
        """All entered files with the number of their run."""
        schema = f"{self.schema}, run int"
        there = path_exists(self.spark, self.path)
        return self.spark.read.schema(schema).parquet(self.path) if there else self.spark.createDataFrame([], schema)

    def new_files(self, source: str) -> DataFrame:
        """Files below ``source`` that no run has entered."""
        return file_inventory(self.spark, source).join(self.files(), ["path", "size_bytes", "modified_at"], "left_anti")

    def next_run(self) -> int:
        return (self.files().agg(F.max("run")).first()[0] or 0) + 1

    def enter(self, files: DataFrame, run: int) -> None:
        """Commits a run: its files appear together, as one write of one small table."""
        files.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/run={run}")


def load_new_files(bookmark: Bookmark, source: str, out: str, read: Callable[[list[str]], DataFrame]) -> int:
    """Appends what ``read`` makes of the new files' paths to the table in ``out``; returns how many files there were.

    Each run has its own folder there. A run that failed is repeated under the same number and replaces what it left.
    """
    files = bookmark.new_files(source).collect()
    if files:
        run = bookmark.next_run()
        read([f.path for f in files]).write.mode("overwrite").parquet(f"{out}/run={run}")
        bookmark.enter(bookmark.spark.createDataFrame(files, FILE_SCHEMA), run)
    return len(files)
