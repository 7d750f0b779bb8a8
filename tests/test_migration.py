"""Travel reports agree with SQL on regular and odd rows; a replaced file month leaves all others alone."""

from __future__ import annotations

import pytest

from lakeworks.plans import arrivals, migration
from lakeworks.testing import compare, duckdb_connection

CASES = {
    "visitor_stays": (migration.visitor_stays, migration.VISITOR_STAYS_SQL),
    "invalid_code_arrivals": (migration.invalid_code_arrivals, migration.INVALID_CODE_ARRIVALS_SQL),
    "monthly_migration_flow": (migration.monthly_migration_flow, migration.MONTHLY_MIGRATION_FLOW_SQL),
    "arrivals_dashboard_refresh": (migration.arrivals_dashboard_refresh, migration.ARRIVALS_DASHBOARD_SQL),
    "lake_month_replace": (migration.lake_month_replace, migration.LAKE_MONTH_REPLACE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_report_matches_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    query, sql = CASES[name]
    ok, diff = compare(query(spark, root).collect(), duckdb_connection(root).execute(sql).fetchall())
    assert ok, diff


def test_month_can_be_replaced_twice_or_by_nothing(spark, odd, tmp_path):
    lake, records = str(tmp_path / "lake"), arrivals.arrivals(spark, odd)
    year, month = records.where("i94yr IS NOT NULL AND i94mon IS NOT NULL").select("i94yr", "i94mon").first()
    others = records.where(f"NOT coalesce(i94yr = {year} AND i94mon = {month}, false)").count()
    arrivals.write_lake(spark, records, lake)
    for delivery in (records, records, records.limit(0)):
        migration.replace_month(spark, delivery, lake, year, month)
        stored = spark.read.schema(arrivals.LAKE_SCHEMA).parquet(lake)
        assert stored.count() == (records.count() if delivery is records else others)
