"""Physical plans: no row-at-a-time Python, pruned lake scans, and results that do not depend on the
number of shuffle partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeworks.operators.relational import filter_date_range
from lakeworks.plans import arrivals, bayes, patients, quotes, scoring, songs
from lakeworks.sources.files import dealt_out, sink_parquet
from lakeworks.testing import compare


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lake_scan_prunes_partitions(spark, sf, tmp_path):
    lake = arrivals.write_lake(spark, arrivals.arrivals(spark, sf), str(tmp_path / "lake"))
    picked = filter_date_range(arrivals.with_arrival_date(lake), "arrdate", "2016-4-1", "2016-4-30",
                               partition_cols=("i94yr", "i94mon"))
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "i94yr" in plan.split("PartitionFilters: [")[1].split("]")[0]


ORDER_SENSITIVE = {
    "quotes_every_nth": quotes.quotes_every_nth,
    "sequential_rate_posterior": bayes.sequential_rate_posterior,
    "roc_curve": scoring.roc_curve,
    "patient_shuffle_batches": patients.patient_shuffle_batches,
    "moving_average": lambda s, r: quotes.adj_close_moving_average(quotes.price_quotes(s, r), bucket_rows=50),
}


@pytest.mark.parametrize("name", sorted(ORDER_SENSITIVE))
def test_same_result_for_any_partition_count(spark, odd, name):
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(ORDER_SENSITIVE[name](spark, odd).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    ok, diff = compare(results[0], results[1])
    assert ok, diff


def test_fact_ids_cover_one_to_n_for_any_partition_count(spark, odd):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("2", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            fact = songs.songplays(songs.play_events(spark, odd), songs.song_files(spark, odd))
            ids = sorted(r[0] for r in fact.select("songplay_id").collect())
            assert ids == list(range(1, len(ids) + 1))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert fact.where(F.col("song_id").isNull()).count() == 0


def test_partitioned_write_drops_repeats_in_its_one_shuffle(spark, tmp_path):
    # Made-up rows; every third one comes three times.
    rows = [(i % 5 if i % 7 else None, f"v{i}" if i % 2 else None, i) for i in range(60) for _ in range(3 if i % 3 == 0 else 1)]
    made = spark.createDataFrame(rows, "month int, text string, n int")
    plan = _plan(dealt_out(made, ["month"], distinct=True))
    assert plan.count("Exchange") == plan.count("Exchange rangepartitioning") == 1
    for keys in (["month"], []):
        sink_parquet(made, str(tmp_path / f"out{len(keys)}"), partition_by=keys, distinct=True)
        assert sorted(r.n for r in spark.read.parquet(str(tmp_path / f"out{len(keys)}")).collect()) == list(range(60))
