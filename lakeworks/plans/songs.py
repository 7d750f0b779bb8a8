"""Song-play star schema: staging the activity log, the fact table and its dimensions.

The activity log holds one JSON object per event (page views, logins, song plays). A play is an
event on page ``NextSong``; it is matched to the song catalogue on exact title, artist name and
duration. Dimensions are one row per key and are built with grouped ``max``/``min`` over structs,
which Spark aggregates partially on the map side, so a user or artist holding a large share of
the rows never lands whole in one task (a window per key would sort all of that key's rows in one
task). Every written table is checked against its key and not-null rules before it is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.operators.ordering import number_runs, surrogate_key
from lakeworks.operators.tables import check_constraints, replace_table, upsert
from lakeworks.session import run_dir, shared_root
from lakeworks.sources.bulk_copy import bulk_copy

# Declared schema of one activity-log event (JSON Lines); reading never infers types.
EVENT_SCHEMA = (
    "artist string, auth string, firstName string, gender string, itemInSession bigint, lastName string, "
    "length double, level string, location string, method string, page string, registration double, "
    "sessionId bigint, song string, status bigint, ts bigint, userAgent string, userId string"
)

STAGING_COLUMNS = ["event_it", *[f.strip().split(" ")[0] for f in EVENT_SCHEMA.split(",")]]

SONGPLAY_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location",
                    "user_agent"]

PLAY_PAGE = "NextSong"

# Users whose events start at or after this instant are applied to the user table as an upsert.
UPSERT_CUTOFF_MS = 1542240000000  # 2018-11-15T00:00:00 UTC


class ConstraintViolation(ValueError):
    """A table failed its key or not-null rules and was not written."""


def song_files(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/song_files.parquet")


def play_events(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/play_events.parquet")


def read_event_logs(spark: SparkSession, path: str) -> DataFrame:
    """Activity-log JSON files under ``path`` with the declared event schema."""
    return spark.read.schema(EVENT_SCHEMA).json(path)


def enforce(df: DataFrame, primary_key: Sequence[str], not_null: Sequence[str], table: str) -> DataFrame:
    """Raises :class:`ConstraintViolation` unless every key and not-null rule passes; returns ``df``."""
    failed = check_constraints(df, primary_key, not_null).where(~F.col("passed")).collect()
    if failed:
        detail = ", ".join(f"{r['rule']}={r['violations']}" for r in failed)
        raise ConstraintViolation(f"{table}: {detail}")
    return df


def append_by_name(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Appends to a Parquet table in its column order; absent columns are written as null."""
    cols = [F.col(c) if c in df.columns else F.lit(None).alias(c) for c in columns]
    df.select(*cols).write.mode("append").parquet(path)


def _next_identity(spark: SparkSession, path: str, col: str) -> int:
    try:
        top = spark.read.parquet(path).agg(F.max(col)).first()[0]
    except Exception as exc:  # the staging table does not exist yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return 0
        raise
    return 0 if top is None else int(top) + 1


def load_event_staging(spark: SparkSession, log_path: str, staging_path: str) -> DataFrame:
    """Appends the log files to the staging table, numbering events on from the table's last number.

    The identity is gap-free and increases in load order (file, then line). Numbers are computed
    from per-partition counts (one small row per input split), not from a one-task window.
    """
    events = read_event_logs(spark, log_path)
    numbered = surrogate_key(events, None, col="event_it", start=_next_identity(spark, staging_path, "event_it"))
    append_by_name(numbered, staging_path, STAGING_COLUMNS)
    return spark.read.parquet(staging_path).select(*STAGING_COLUMNS)


EVENT_COPY_SCHEMA = "event_it bigint, artist string, auth string, firstName string, gender string, itemInSession bigint, lastName string"
EVENT_COPY_FIELDS = ["itemInSession", "artist", "auth", "firstName", "gender"]


def copy_event_log(spark: SparkSession, log_path: str, staging_path: str) -> DataFrame:
    """Bulk-copies activity-log text with the fields ``EVENT_COPY_FIELDS`` to the staging table: all records or none."""
    return bulk_copy(spark, log_path, staging_path, EVENT_COPY_SCHEMA, EVENT_COPY_FIELDS, identity="event_it")


def plays(events: DataFrame) -> DataFrame:
    """Distinct song-play events with a user."""
    return events.where((F.col("page") == PLAY_PAGE) & (F.col("userId") != "")).distinct()


def song_lookup(songs: DataFrame) -> DataFrame:
    """One catalogue entry per (title, artist name, duration): the smallest matching song id.

    Pre-aggregating the catalogue keeps the play join one-to-one, so the big side is never
    multiplied and needs no de-duplication after the join.
    """
    best = F.min(F.struct("song_id", "artist_id")).alias("best")
    return (songs.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("duration").isNotNull())
            .groupBy("title", "artist_name", "duration").agg(best)
            .select("title", "artist_name", "duration", "best.song_id", "best.artist_id"))


def songplay_rows(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Fact rows (without the surrogate id) for plays that match the catalogue.

    The join is an equi-join on three columns; adaptive execution broadcasts the catalogue when it
    is small and splits skewed partitions of the play side when one song dominates.
    """
    p = plays(events)
    lk = song_lookup(songs)
    cond = [p["song"] == lk["title"], p["artist"] == lk["artist_name"], p["length"] == lk["duration"]]
    return p.join(lk, cond, "inner").select(
        F.timestamp_millis("ts").alias("start_time"),
        F.col("userId").cast("bigint").alias("user_id"),
        "level", "song_id", "artist_id",
        F.col("sessionId").cast("string").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def songplays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """The fact table: matched plays numbered 1, 2, … as ``songplay_id``."""
    rows = songplay_rows(events, songs)
    return surrogate_key(rows, None, col="songplay_id", start=1).select("songplay_id", *SONGPLAY_COLUMNS)


def users(events: DataFrame) -> DataFrame:
    """One row per user from the latest event (ts, then level, then item in session)."""
    latest = F.max(F.struct("ts", "level", "itemInSession", "firstName", "lastName", "gender")).alias("r")
    return (events.where((F.col("userId") != "") & F.col("firstName").isNotNull() & F.col("lastName").isNotNull())
            .groupBy("userId").agg(latest)
            .select(F.col("userId").cast("bigint").alias("user_id"),
                    F.col("r.firstName").alias("first_name"), F.col("r.lastName").alias("last_name"),
                    F.col("r.gender").alias("gender"), F.col("r.level").alias("level")))


def songs_table(songs: DataFrame) -> DataFrame:
    """One row per (song_id, artist_id); differing rows resolve to the smallest title, then duration."""
    first = F.min(F.struct("title", "duration", "year")).alias("r")
    return (songs.where(F.col("title").isNotNull()).groupBy("song_id", "artist_id").agg(first)
            .select("song_id", F.col("r.title").alias("title"), "artist_id",
                    F.col("r.year").cast("int").alias("year"), F.col("r.duration").alias("duration")))


def artists(songs: DataFrame) -> DataFrame:
    """One row per artist from the artist's row with the smallest song id."""
    first = F.min(F.struct("song_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude"))
    return (songs.where(F.col("artist_name").isNotNull()).groupBy("artist_id").agg(first.alias("r"))
            .select("artist_id", F.col("r.artist_name").alias("name"), F.col("r.artist_location").alias("location"),
                    F.col("r.artist_latitude").alias("latitude"), F.col("r.artist_longitude").alias("longitude")))


def time_parts(events: DataFrame) -> DataFrame:
    """Calendar parts (UTC) of every distinct play start time; weekday Monday = 0 … Sunday = 6."""
    t = events.where(F.col("page") == PLAY_PAGE).select("ts").distinct().select(
        F.timestamp_millis("ts").alias("start_time"))
    utc = F.to_utc_timestamp("start_time", F.current_timezone())
    return t.select(
        "start_time",
        F.hour(utc).alias("hour"), F.dayofmonth(utc).alias("day"), F.weekofyear(utc).alias("week"),
        F.month(utc).alias("month"), F.year(utc).alias("year"), F.weekday(utc).alias("weekday"),
    )


def weekly_top(fact: DataFrame, catalogue: DataFrame, k: int = 10) -> DataFrame:
    """The k most played songs of each week (Monday to Sunday, UTC); ties go to the smaller song id.

    Plays are counted per week and song first, so the ranking sees one row per song.
    """
    utc = F.to_utc_timestamp("start_time", F.current_timezone())
    counts = (fact.groupBy(F.date_trunc("week", utc).cast("date").alias("week_start"), "song_id")
              .agg(F.count(F.lit(1)).alias("plays")))
    order = Window.partitionBy("week_start").orderBy(F.desc("plays"), "song_id")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    titles = catalogue.groupBy("song_id").agg(F.min("title").alias("title"))
    return top.join(titles, "song_id", "left").select("week_start", "rank", "song_id", "title", "plays")


def weekly_top_songs(spark: SparkSession, root: str) -> DataFrame:
    catalogue = song_files(spark, root)
    return weekly_top(songplay_rows(play_events(spark, root), catalogue), songs_table(catalogue))


def level_history(events: DataFrame) -> DataFrame:
    """Spells of each user on one level, from the first event of a spell to that of the next; the last one is open.

    Events delivered twice count once. Events of one instant are added up first, ``free`` before ``paid``.
    """
    known = events.where(F.col("userId") != "").distinct()
    moments = known.groupBy(F.col("userId").cast("bigint").alias("user_id"), "ts", "level").agg(F.count(F.lit(1)).alias("events"))
    spells = (number_runs(moments, ["user_id"], ["ts", "level"], "level", "spell").groupBy("user_id", "spell")
              .agg(F.first("level").alias("level"), F.timestamp_millis(F.min("ts")).alias("valid_from"), F.sum("events").alias("events")))
    following = spells.select("user_id", (F.col("spell") - 1).alias("spell"), F.col("valid_from").alias("valid_to"))
    return spells.join(following, ["user_id", "spell"], "left").select(
        "user_id", F.col("spell").cast("int").alias("spell"), "level", "valid_from", "valid_to", "events")


def user_level_history(spark: SparkSession, root: str) -> DataFrame:
    """When each user was on the free and on the paid level."""
    return level_history(play_events(spark, root))


def write_checked(spark: SparkSession, df: DataFrame, path: str, primary_key: Sequence[str],
                  not_null: Sequence[str], table: str) -> DataFrame:
    """Checks the rules on the rows to be written, writes them, and returns the written table.

    The rows are checkpointed first so the check and the write see the same rows even when the
    surrogate ids depend on input order.
    """
    shared_root(spark)
    fixed = df.checkpoint(eager=True)
    enforce(fixed, primary_key, not_null, table)
    fixed.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def user_upsert(spark: SparkSession, events: DataFrame, cutoff_ms: int, table: str, root: str) -> DataFrame:
    """Builds the user table from events before the cutoff, then upserts users from later events.

    The base version is only a folder; the table is repointed once, after the merged version is
    complete, so a run that fails at any step leaves the previous table in place.
    """
    before = users(events.where(F.col("ts") < cutoff_ms))
    after = users(events.where(F.col("ts") >= cutoff_ms))
    before.write.mode("errorifexists").parquet(f"{root}/v=base")
    merged = upsert(spark.read.parquet(f"{root}/v=base"), after, ["user_id"], ["level"])
    return replace_table(spark, merged, table, root, "upsert-1")


# ---------------------------------------------------------------------------------------------
# Named queries over the tables of a folder.
# ---------------------------------------------------------------------------------------------


def songplays_fact(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    path = out or run_dir(spark, "songplays")
    fact = songplays(play_events(spark, root), song_files(spark, root))
    return write_checked(spark, fact, path, ["songplay_id"], ["songplay_id", "start_time", "user_id", "song_id",
                                                              "artist_id"], "songplays")


def users_dimension(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    path = out or run_dir(spark, "users")
    return write_checked(spark, users(play_events(spark, root)), path, ["user_id"], ["user_id"], "users")


def songs_dimension(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    path = out or run_dir(spark, "songs")
    return write_checked(spark, songs_table(song_files(spark, root)), path, ["song_id", "artist_id"],
                         ["song_id", "artist_id", "title"], "songs")


def artists_dimension(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    path = out or run_dir(spark, "artists")
    return write_checked(spark, artists(song_files(spark, root)), path, ["artist_id"], ["artist_id", "name"],
                         "artists")


def time_dimension(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    path = out or run_dir(spark, "time")
    return write_checked(spark, time_parts(play_events(spark, root)), path, ["start_time"], ["start_time"], "time")


def user_level_upsert(spark: SparkSession, root: str, out: str | None = None,
                      table: str = "lake_users") -> DataFrame:
    path = out or run_dir(spark, "users_upsert")
    return user_upsert(spark, play_events(spark, root), UPSERT_CUTOFF_MS, table, path)


def song_staging_key_check(spark: SparkSession, root: str) -> DataFrame:
    return check_constraints(song_files(spark, root), ["song_id", "artist_id"],
                             ["artist_id", "artist_name", "song_id", "title"])


SONGPLAYS_FACT_SQL = """
WITH p AS (
  SELECT DISTINCT * FROM play_events WHERE page = 'NextSong' AND userId <> ''
), lk AS (
  SELECT title, artist_name, duration, min(song_id) AS song_id,
         arg_min(artist_id, song_id) AS artist_id
  FROM (SELECT DISTINCT title, artist_name, duration, song_id, artist_id FROM song_files
        WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL)
  GROUP BY title, artist_name, duration
)
SELECT make_timestamp(p.ts * 1000) AS start_time, CAST(p.userId AS BIGINT) AS user_id, p.level,
       lk.song_id, lk.artist_id, CAST(p.sessionId AS VARCHAR) AS session_id, p.location,
       p.userAgent AS user_agent
FROM p JOIN lk ON p.song = lk.title AND p.artist = lk.artist_name AND p.length = lk.duration
"""

USERS_DIMENSION_SQL = """
SELECT CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM (
  SELECT *, row_number() OVER (PARTITION BY userId
                               ORDER BY ts DESC, level DESC, itemInSession DESC,
                                        firstName DESC, lastName DESC, gender DESC NULLS LAST) AS rn
  FROM play_events WHERE userId <> '' AND firstName IS NOT NULL AND lastName IS NOT NULL
) WHERE rn = 1
"""

SONGS_DIMENSION_SQL = """
SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration
FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id, artist_id
                               ORDER BY title, duration NULLS FIRST, year NULLS FIRST) AS rn
  FROM song_files WHERE title IS NOT NULL
) WHERE rn = 1
"""

ARTISTS_DIMENSION_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude
FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id
                               ORDER BY song_id, artist_name, artist_location NULLS FIRST,
                                        artist_latitude NULLS FIRST, artist_longitude NULLS FIRST) AS rn
  FROM song_files WHERE artist_name IS NOT NULL
) WHERE rn = 1
"""

TIME_DIMENSION_SQL = """
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(isodow(start_time) - 1 AS INTEGER) AS weekday
FROM (SELECT DISTINCT make_timestamp(ts * 1000) AS start_time FROM play_events WHERE page = 'NextSong')
"""

USER_LEVEL_UPSERT_SQL = """
WITH ranked AS (
  SELECT *, ts < 1542240000000 AS early,
         row_number() OVER (PARTITION BY userId, ts < 1542240000000
                            ORDER BY ts DESC, level DESC, itemInSession DESC,
                                     firstName DESC, lastName DESC, gender DESC NULLS LAST) AS rn
  FROM play_events WHERE userId <> '' AND firstName IS NOT NULL AND lastName IS NOT NULL
), t AS (SELECT * FROM ranked WHERE rn = 1 AND early),
   s AS (SELECT * FROM ranked WHERE rn = 1 AND NOT early)
SELECT CAST(coalesce(t.userId, s.userId) AS BIGINT) AS user_id,
       CASE WHEN t.userId IS NOT NULL THEN t.firstName ELSE s.firstName END AS first_name,
       CASE WHEN t.userId IS NOT NULL THEN t.lastName ELSE s.lastName END AS last_name,
       CASE WHEN t.userId IS NOT NULL THEN t.gender ELSE s.gender END AS gender,
       CASE WHEN s.userId IS NOT NULL THEN s.level ELSE t.level END AS level
FROM t FULL JOIN s ON t.userId = s.userId
"""

SONG_STAGING_KEY_CHECK_SQL = """
SELECT rule, violations, violations = 0 AS passed FROM (
  SELECT 1 AS o, 'key_song_id_artist_id' AS rule,
         (SELECT count(*) FROM song_files) - (SELECT count(*) FROM (SELECT DISTINCT song_id, artist_id FROM song_files))
         AS violations
  UNION ALL SELECT 2, 'not_null_artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM song_files
  UNION ALL SELECT 3, 'not_null_artist_name', count(*) FILTER (WHERE artist_name IS NULL) FROM song_files
  UNION ALL SELECT 4, 'not_null_song_id', count(*) FILTER (WHERE song_id IS NULL) FROM song_files
  UNION ALL SELECT 5, 'not_null_title', count(*) FILTER (WHERE title IS NULL) FROM song_files
)
"""

WEEKLY_TOP_SONGS_SQL = f"""
WITH n AS (SELECT CAST(date_trunc('week', start_time) AS DATE) AS week_start, song_id, count(*) AS plays
           FROM ({SONGPLAYS_FACT_SQL}) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_id) AS rank FROM n)
SELECT week_start, rank, song_id, title, plays
FROM r JOIN (SELECT song_id, min(title) AS title FROM ({SONGS_DIMENSION_SQL}) GROUP BY song_id) USING (song_id) WHERE rank <= 10
"""

USER_LEVEL_HISTORY_SQL = """
WITH moments AS (
  SELECT CAST(userId AS BIGINT) AS user_id, ts, level, count(*) AS events
  FROM (SELECT DISTINCT * FROM play_events WHERE userId <> '') GROUP BY ALL
), marked AS (
  SELECT *, level IS DISTINCT FROM lag(level) OVER w OR row_number() OVER w = 1 AS changed FROM moments
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, level)
), numbered AS (
  SELECT *, CAST(count(*) FILTER (WHERE changed) OVER (PARTITION BY user_id ORDER BY ts, level) AS INTEGER) AS spell FROM marked
), spells AS (
  SELECT user_id, spell, any_value(level) AS level, make_timestamp(min(ts) * 1000) AS valid_from, CAST(sum(events) AS BIGINT) AS events
  FROM numbered GROUP BY user_id, spell
)
SELECT user_id, spell, level, valid_from, lead(valid_from) OVER (PARTITION BY user_id ORDER BY spell) AS valid_to, events FROM spells
"""
