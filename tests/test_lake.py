"""The arrival lake: checks that count while writing, and the port × day matrix."""

from __future__ import annotations

import datetime as dt

from lakeworks.plans.arrivals import arrivals, lake_null_count_check, lake_row_count_check, port_day_totals


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_checks_convert_the_records_only_while_writing(spark, odd):
    """What is left to run reads the stored lake, and of the raw records no column."""
    rows = lake_row_count_check(spark, odd)
    raw_scans = [line for line in plan(rows).splitlines() if "arrival_records.parquet" in line]
    assert len(raw_scans) == 1 and "ReadSchema: struct<>" in raw_scans[0]
    found = rows.first()
    assert found.passed and found.distinct_rows == arrivals(spark, odd).count() < found.source_rows
    nulls = lake_null_count_check(spark, odd)
    assert "arrival_records.parquet" not in plan(nulls)
    assert nulls.count() == 28 and nulls.where("NOT passed").isEmpty() and not nulls.where("source_nulls > 0").isEmpty()


def test_port_day_matrix(spark, odd, tmp_path):
    first, last = dt.date(2016, 4, 20), dt.date(2016, 4, 25)
    records = [r for r in arrivals(spark, odd).select("i94port", "arrdate", "count").collect() if r.arrdate and first <= r.arrdate <= last]
    days = sorted({r.arrdate for r in records})
    found = port_day_totals(spark, odd, str(first), str(last), out=f"{tmp_path}/matrix").collect()
    assert {r.i94port for r in found} == {r.i94port for r in records}
    for row in found:
        assert row.days == days
        assert row.totals == [sum(r["count"] for r in records if (r.i94port, r.arrdate) == (row.i94port, day)) for day in days]
    assert spark.read.parquet(f"{tmp_path}/matrix").columns == ["i94port", *map(str, days)]


def test_port_day_matrix_of_a_period_without_arrivals(spark, odd):
    assert port_day_totals(spark, odd, "1999-01-01", "1999-01-05").collect() == []
    some = port_day_totals(spark, odd, "2015-11-30", "2015-12-31")
    assert all(len(row.days) == len(row.totals) for row in some.collect())
