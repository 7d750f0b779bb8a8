"""Change capture publishes each account once by id mark; the replayed log has every row once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeworks.plans import accounts
from lakeworks.testing import compare, duckdb_connection


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_capture_and_replay_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    con = duckdb_connection(root)
    got = accounts.accounts_change_capture(spark, root).collect()
    assert compare(got, con.execute(accounts.ACCOUNTS_CHANGE_CAPTURE_SQL).fetchall())[0]
    got = accounts.accounts_stream_replay(spark, root).collect()
    assert compare(got, con.execute(accounts.ACCOUNTS_STREAM_REPLAY_SQL).fetchall())[0]


def test_polls_follow_the_mark(spark, sf, tmp_path):
    log_dir = str(tmp_path / "log")
    table = accounts.accounts(spark, sf)
    mid = table.agg(F.percentile_approx("id", 0.5)).first()[0]
    assert accounts.poll_changes(table.where(F.col("id") <= mid), log_dir) == 1
    # A row below the mark that commits late is never published.
    late = spark.createDataFrame([(-5, "late")], "id bigint, name string")
    assert accounts.poll_changes(late, log_dir) == 0
    assert accounts.poll_changes(table, log_dir) == 2
    assert accounts.poll_changes(table, log_dir) == 0
    log = accounts.read_log(spark, log_dir)
    assert log.count() == table.count() == log.select("id").distinct().count()
    assert log.where((F.col("poll") == 1) != (F.col("id") <= mid)).count() == 0

    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    accounts.replay_log(spark, log_dir, sink, ckpt, timeout_s=300)
    accounts.replay_log(spark, log_dir, sink, ckpt, timeout_s=300)
    assert spark.read.parquet(sink).count() == table.count()


def test_interrupted_poll_publishes_nothing(spark, sf, tmp_path, monkeypatch):
    log_dir = str(tmp_path / "log")
    table = accounts.accounts(spark, sf)

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(accounts, "publish_folder", stopped)
        accounts.poll_changes(table, log_dir)
    assert accounts.log_mark(spark, log_dir) == (None, 0)
    assert accounts.poll_changes(table, log_dir) == 1
    assert accounts.read_log(spark, log_dir).count() == table.count()
