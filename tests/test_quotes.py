"""Price reports agree with SQL; the catalog listing is repeatable; zip archives read back exactly."""

from __future__ import annotations

import io
import zipfile

import pytest

from lakeworks.plans import catalog, quotes
from lakeworks.sources.archives import read_zipped_csv
from lakeworks.testing import compare, duckdb_connection

CASES = {
    "quotes_to_parquet": (quotes.quotes_to_parquet, quotes.QUOTES_TO_PARQUET_SQL),
    "quotes_moving_average": (quotes.quotes_moving_average, quotes.QUOTES_MOVING_AVERAGE_SQL),
    "quotes_every_nth": (quotes.quotes_every_nth, quotes.QUOTES_EVERY_NTH_SQL),
    "wide_range_days": (quotes.wide_range_days, quotes.WIDE_RANGE_DAYS_SQL),
    "ticker_max_close": (quotes.ticker_max_close, quotes.TICKER_MAX_CLOSE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_quote_report_matches_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    query, sql = CASES[name]
    ok, diff = compare(query(spark, root).collect(), duckdb_connection(root).execute(sql).fetchall())
    assert ok, diff


def test_bucketed_moving_average_equals_plain(spark, odd):
    df = quotes.price_quotes(spark, odd)
    small = quotes.adj_close_moving_average(df, bucket_rows=7).collect()
    ok, diff = compare(small, duckdb_connection(odd).execute(quotes.QUOTES_MOVING_AVERAGE_SQL).fetchall())
    assert ok, diff


def test_map_types_nulls_what_does_not_fit(spark):
    raw = spark.createDataFrame([("2024-01-02", "1.5", "x", "2", "3", "4", "12", "t"),
                                 ("2024-01-03", "", "2", "2", "3", "4", "9e40", "t")],
                                ", ".join(f"{c} string" for c, _ in quotes.QUOTE_TYPES))
    got = [tuple(r) for r in quotes.map_types(raw).collect()]
    assert got[0] == ("2024-01-02", 1.5, None, 2.0, 3.0, 4.0, 12, "t")
    assert got[1][1] is None and got[1][6] is None


def test_catalog_listing_repeatable_and_drop(spark, sf):
    first = catalog.catalog_listing(spark, sf).collect()
    assert compare(first, catalog.catalog_listing(spark, sf).collect())[0]
    tables = {r.table_name for r in first}
    assert {"arrivals", "country_codes", "port_codes"} <= tables
    parts = {r.column_name for r in first if r.table_name == "arrivals" and r.is_partition}
    assert parts == {"i94yr", "i94mon"}
    catalog.drop_lake_table(spark, "port_codes")
    assert "port_codes" not in {r.table_name for r in catalog.catalog_list(spark, "lake").collect()}
    catalog.ensure_lake_tables(spark, sf)


def test_zipped_csv_round_trip(spark, tmp_path):
    rows = [("2024-01-02", "1.5", "7"), ("2024-01-03", "", "8"), ("2024-01-04", "2.25", "")]
    for k in range(2):
        with zipfile.ZipFile(tmp_path / f"part{k}.zip", "w") as z:
            body = io.StringIO()
            body.write("date,close,volume\n")
            for r in rows:
                body.write(",".join(r) + "\n")
            z.writestr(f"m{k}.csv", body.getvalue())
            z.writestr("empty.csv", "date,close,volume\n")
    got = read_zipped_csv(spark, str(tmp_path), "date string, close double, volume bigint")
    assert got.count() == 6
    vals = sorted((r.date, r.close, r.volume) for r in got.collect())
    assert vals[0] == ("2024-01-02", 1.5, 7) and ("2024-01-03", None, 8) in vals


def test_registration_marks_lost_folders(spark, tmp_path):
    files, table = str(tmp_path / "files"), "prices.marked"
    # Made up for the test: one price row for one ticker.
    row = spark.createDataFrame([("2020-01-02", 1.0, "kept")], "date string, open double, partition_0 string")
    row.write.partitionBy("partition_0").option("header", True).csv(files)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    lost = lambda: dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect()).get(quotes.LOST_FOLDERS)
    assert quotes.register_quotes(spark, files, table) == [] and not lost()
    folder = tmp_path / "files" / "partition_0=gone"
    folder.mkdir()
    spark.sql(f"ALTER TABLE {table} ADD PARTITION (partition_0 = 'gone') LOCATION '{folder}'")
    folder.rmdir()
    assert quotes.register_quotes(spark, files, table) == ["partition_0=gone"]
    assert quotes.register_quotes(spark, files, table) == [] and lost() == "partition_0=gone"
    folder.mkdir()
    spark.sql(f"ALTER TABLE {table} ADD PARTITION (partition_0 = 'gone') LOCATION '{folder}'")
    quotes.register_quotes(spark, files, table)
    assert lost() == ""
