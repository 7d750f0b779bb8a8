"""The arrival intake: each file is loaded once, and one whose load fails is taken again."""

from __future__ import annotations

import pytest

from lakeworks.plans import intake
from lakeworks.plans.arrivals import LAKE_SCHEMA, arrivals, read_raw_arrivals


def test_months_are_taken_in_once(spark, odd, tmp_path):
    landing, lake, ledger = (f"{tmp_path}/{name}" for name in ("landing zone", "lake", "ledger"))
    raw = read_raw_arrivals(spark, odd)
    early, late = raw.where("i94mon < 4"), raw.where("i94mon = 4 AND i94yr = 2016")
    early.repartition("i94yr", "i94mon").write.parquet(landing)
    first = intake.take_in(spark, landing, lake, ledger).collect()
    assert {r.run for r in first} == {1}
    late.coalesce(1).write.mode("append").parquet(landing)
    raw.where("false").coalesce(1).write.mode("append").parquet(landing)
    second = intake.take_in(spark, landing, lake, ledger).collect()
    added = [r for r in second if r.run == 2]
    assert sorted((r.i94yr, r.i94mon, r.raw_rows) for r in added if r.raw_rows) == [(2016, 4, late.count())]
    assert sorted(map(str, intake.take_in(spark, landing, lake, ledger).collect())) == sorted(map(str, second))
    clean = arrivals(spark, odd)
    months = {(r.i94yr, r.i94mon): r["count"] for r in clean.groupBy("i94yr", "i94mon").count().collect()}
    assert all(r.stored_rows == months[r.i94yr, r.i94mon] for r in second if r.raw_rows)
    assert spark.read.schema(LAKE_SCHEMA).parquet(lake).count() == clean.where("i94mon < 4 OR (i94mon = 4 AND i94yr = 2016)").count()


def test_a_broken_file_stays_out_of_the_ledger(spark, odd, tmp_path):
    landing, lake, ledger = (f"{tmp_path}/{name}" for name in ("landing", "lake", "ledger"))
    raw = read_raw_arrivals(spark, odd).where("i94mon = 2")
    raw.coalesce(1).write.parquet(landing)
    broken = tmp_path / "landing" / "later.parquet"
    broken.write_bytes(b"made up for the test: no Parquet file")
    with pytest.raises(Exception):
        intake.take_in(spark, landing, lake, ledger)
    assert intake.Bookmark(spark, ledger, intake.LEDGER_SCHEMA).files().isEmpty()
    spark.createDataFrame(raw.take(1), raw.schema).coalesce(1).write.parquet(f"{tmp_path}/good")
    broken.write_bytes(next((tmp_path / "good").glob("part*")).read_bytes())
    entries = intake.take_in(spark, landing, lake, ledger).collect()
    assert len(entries) >= 2 and {r.run for r in entries} == {1}
