"""Song-play star schema: dimensions and fact agree with SQL; ids, upserts and checks behave."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeworks.operators.tables import upsert
from lakeworks.plans import songs
from lakeworks.testing import compare, duckdb_connection

CASES = {
    "users_dimension": (songs.users_dimension, songs.USERS_DIMENSION_SQL),
    "songs_dimension": (songs.songs_dimension, songs.SONGS_DIMENSION_SQL),
    "artists_dimension": (songs.artists_dimension, songs.ARTISTS_DIMENSION_SQL),
    "time_dimension": (songs.time_dimension, songs.TIME_DIMENSION_SQL),
    "user_level_upsert": (songs.user_level_upsert, songs.USER_LEVEL_UPSERT_SQL),
    "user_level_history": (songs.user_level_history, songs.USER_LEVEL_HISTORY_SQL),
    "weekly_top_songs": (songs.weekly_top_songs, songs.WEEKLY_TOP_SONGS_SQL),
    "song_staging_key_check": (songs.song_staging_key_check, songs.SONG_STAGING_KEY_CHECK_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_dimension_matches_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    query, sql = CASES[name]
    ok, diff = compare(query(spark, root).collect(), duckdb_connection(root).execute(sql).fetchall())
    assert ok, diff


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_fact_rows_and_ids(spark, request, which):
    root = request.getfixturevalue(which)
    fact = songs.songplays_fact(spark, root)
    want = duckdb_connection(root).execute(songs.SONGPLAYS_FACT_SQL).fetchall()
    ok, diff = compare(fact.drop("songplay_id").collect(), want)
    assert ok, diff
    ids = sorted(r[0] for r in fact.select("songplay_id").collect())
    assert ids == list(range(1, len(want) + 1))


def test_upsert_twice_is_same_table(spark, sf):
    events = songs.play_events(spark, sf)
    target = songs.users(events.where(F.col("ts") < songs.UPSERT_CUTOFF_MS))
    source = songs.users(events.where(F.col("ts") >= songs.UPSERT_CUTOFF_MS))
    once = upsert(target, source, ["user_id"], ["level"])
    twice = upsert(once, source, ["user_id"], ["level"])
    assert compare(once.collect(), twice.collect())[0]
    assert once.select("user_id").distinct().count() == once.count()


def test_upsert_small_cases(spark):
    target = spark.createDataFrame([(1, "Ann", "F", "free"), (2, "Bo", None, "paid")],
                                   "user_id bigint, first_name string, gender string, level string")
    source = spark.createDataFrame([(2, "Bob", "M", None), (3, "Cy", "M", "paid")],
                                   "user_id bigint, first_name string, gender string, level string")
    got = sorted(upsert(target, source, ["user_id"], ["level"]).collect())
    assert [tuple(r) for r in got] == [(1, "Ann", "F", "free"), (2, "Bo", None, None), (3, "Cy", "M", "paid")]


def test_failed_check_writes_nothing(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "k bigint, v string")
    path = str(tmp_path / "t")
    with pytest.raises(songs.ConstraintViolation):
        songs.write_checked(spark, rows, path, ["k"], ["k"], "t")
    assert not (tmp_path / "t").exists()


def test_key_check_counts_null_keys_once(spark):
    rows = spark.createDataFrame([(None, "x"), (None, "x"), ("a", None), ("a", "y")], "a string, b string")
    got = {r["rule"]: r["violations"] for r in songs.check_constraints(rows, ["a"], ["a", "b"]).collect()}
    assert got == {"key_a": 2, "not_null_a": 2, "not_null_b": 1}


def test_time_parts_in_utc(spark):
    # 2018-11-18 23:30 UTC is a Sunday in ISO week 46.
    ev = spark.createDataFrame([(1542583800000, "NextSong"), (1542583800000, "NextSong"), (5, "Home")],
                               "ts bigint, page string")
    rows = songs.time_parts(ev).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.hour, r.day, r.week, r.month, r.year, r.weekday) == (23, 18, 46, 11, 2018, 6)
