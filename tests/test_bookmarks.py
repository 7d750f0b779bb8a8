"""Bookmarked loads: files are loaded once, and those of a failed run again. SQL text over named frames."""

from __future__ import annotations

from collections import Counter

import pytest

from lakeworks.plans import catalog, quotes
from lakeworks.sources.bookmarks import Bookmark, load_new_files


def test_price_files_are_loaded_once(spark, odd, tmp_path):
    source, out, mark = f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/mark"
    prices = quotes.price_quotes(spark, odd)
    prices.repartition(3).write.parquet(source)
    assert quotes.load_price_table(spark, source, out, mark) == 3
    assert quotes.load_price_table(spark, source, out, mark) == 0
    prices.limit(5).coalesce(1).write.mode("append").parquet(source)
    assert quotes.load_price_table(spark, source, out, mark) == 1
    assert spark.read.parquet(out).count() == prices.count() + 5
    assert quotes.load_price_table(spark, source, f"{tmp_path}/all", None) == 4
    assert quotes.load_price_table(spark, source, f"{tmp_path}/all", None) == 4
    assert spark.read.parquet(f"{tmp_path}/all").count() == prices.count() + 5


def test_rerun_of_the_named_job_adds_nothing(spark, odd, tmp_path):
    out = f"{tmp_path}/quotes"
    first = Counter(map(tuple, quotes.quotes_to_parquet(spark, odd, out).collect()))
    assert Counter(map(tuple, quotes.quotes_to_parquet(spark, odd, out).collect())) == first


def test_a_failed_run_is_taken_again(spark, tmp_path):
    source, out = f"{tmp_path}/in", f"{tmp_path}/out"
    spark.range(100).repartition(2).write.parquet(source)
    mark = Bookmark(spark, f"{tmp_path}/mark")

    def broken(paths):
        return spark.read.parquet(*paths).selectExpr("if(id = 7, raise_error('broken'), id) AS id")

    with pytest.raises(Exception, match="broken"):
        load_new_files(mark, source, out, broken)
    assert mark.files().isEmpty()
    # A run that stored its rows but stopped before it entered its files is replaced by the next one.
    spark.range(3).write.mode("overwrite").parquet(f"{out}/run=1")
    assert load_new_files(mark, source, out, lambda paths: spark.read.parquet(*paths)) == 2
    assert sorted(r.id for r in spark.read.parquet(out).collect()) == list(range(100))
    assert {r.run for r in mark.files().collect()} == {1}


def test_sql_over_frames_reads_only_what_it_needs(spark, odd):
    spark.range(3).createOrReplaceTempView("prices")
    answer = catalog.sql_query(spark, "SELECT max(close) AS top FROM Prices WHERE partition_0 = 'x'", {"Prices": quotes.price_quotes(spark, odd)})
    plan = answer._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<close:double,partition_0:string>" in plan and "EqualTo(partition_0,x)" in plan
    assert answer.first().top is None and spark.table("prices").count() == 3
    spark.catalog.dropTempView("prices")


def test_arrivals_by_mode(spark, odd):
    found = {r["mode"]: r.n for r in catalog.arrivals_by_mode(spark, odd).collect()}
    records = catalog.arrivals(spark, odd)
    assert sum(found.values()) == records.count() and found["Air"] == records.where("i94mode = 1").count()
