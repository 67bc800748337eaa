"""The star schema: one play fact and four dimensions derived from the staging tables.

Each ``*_rows`` function is a pure DataFrame transformation over typed staging tables
(``staging_events`` and ``staging_songs`` columns). The ``build_*`` functions read the stored
inputs of one source folder, type them as staging tables and return the table's rows.

Behaviour kept on purpose, because downstream reports depend on it:

- ``songplays`` holds only plays that match the catalog exactly, one row per distinct
  (start second, user, level, song id, artist id, session, location, agent); plays in the same
  second collapse, and a catalog pair held by two song ids gives two rows.
- ``users`` is not unique by ``user_id``: every distinct profile/level combination is a row.
- ``songs`` and ``artists`` repeat an id whenever an attribute differs; artist coordinates are
  de-duplicated as text and rounded afterwards, so rows can become identical and stay repeated.
- ``time`` covers every play second, matched or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import (
    is_play,
    start_time,
    truncate_to_whole,
    user_id_int,
    weekday_from_sunday,
)
from starmart.operators.dense_index import dense_index
from starmart.operators.match import catalog_pairs, split_hot_keys_match
from starmart.session import stored
from starmart.sources import tables

# Column order of the fact; the id numbers rows in ascending order of the other eight.
SONGPLAY_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id",
                    "location", "user_agent"]

STAGING_EVENT_COLUMNS = [
    "artist", "auth", "first_name", "gender", "item_in_session", "last_name", "length",
    "level", "location", "method", "page", "registration", "session_id", "song", "status",
    "ts", "user_agent", "user_id",
]


def staging_events_from_log(log: DataFrame) -> DataFrame:
    """Type the stored activity log as ``staging_events``: the textual user id becomes an int
    (``''`` gives NULL) and the session id an int; ``length`` keeps its played seconds."""
    return log.select(
        *[user_id_int("user_id").alias("user_id") if c == "user_id"
          else F.col("session_id").cast("int").alias("session_id") if c == "session_id"
          else F.col(c) for c in STAGING_EVENT_COLUMNS])


def songplay_tuples(staging_events: DataFrame, staging_songs: DataFrame) -> DataFrame:
    """Distinct matched plays: the fact's eight non-id columns, NULLs equal.

    The plays are stored, because the match reads them twice: to find hot songs and to join. Copies
    are dropped after the match only, so all plays are shuffled once less.
    """
    plays = stored(staging_events.where(
        is_play() & F.col("artist").isNotNull() & F.col("song").isNotNull()).select(
            start_time("ts").alias("start_time"), "user_id", "level", "session_id", "location",
            "user_agent", "artist", "song"), "plays")
    matched = split_hot_keys_match(plays, catalog_pairs(staging_songs),
                                   told_apart_by=plays.columns)
    return matched.select(*SONGPLAY_COLUMNS).distinct()


def songplays_rows(staging_events: DataFrame, staging_songs: DataFrame,
                   first_id: int = 0) -> DataFrame:
    """The fact: distinct matched plays numbered densely from ``first_id`` in ascending order of
    (start_time, user_id, level, song_id, artist_id, session_id, location, user_agent)."""
    return dense_index(songplay_tuples(staging_events, staging_songs), SONGPLAY_COLUMNS,
                       "songplay_id", start=first_id)


def users_rows(staging_events: DataFrame) -> DataFrame:
    """Distinct user profiles seen on any page; logged-out rows (NULL id) are skipped."""
    return (staging_events.where(F.col("user_id").isNotNull())
            .select("user_id", "first_name", "last_name", "gender", "level").distinct())


def songs_rows(staging_songs: DataFrame) -> DataFrame:
    """Distinct catalog songs with an id; duration truncated to whole seconds."""
    return (staging_songs.where(F.col("song_id").isNotNull())
            .select("song_id", "title", "artist_id", F.col("year").cast("int").alias("year"),
                    truncate_to_whole("duration").alias("duration"))
            .distinct())


def artists_rows(staging_songs: DataFrame) -> DataFrame:
    """Distinct catalog artists with an id; coordinates compared as text, then rounded half away
    from zero to whole degrees (``decimal(18,0)``)."""
    distinct_text = (staging_songs.where(F.col("artist_id").isNotNull())
                     .select("artist_id", "artist_name", "artist_location", "artist_latitude",
                             "artist_longitude")
                     .distinct())
    return distinct_text.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").cast("decimal(18,0)").alias("latitude"),
        F.col("artist_longitude").cast("decimal(18,0)").alias("longitude"))


def time_rows(staging_events: DataFrame) -> DataFrame:
    """Calendar parts of every distinct second holding a play (matched or not).

    Seconds are de-duplicated before the parts are derived, as the parts depend on the second
    alone. ``week`` is the ISO week and ``year`` the calendar year, so they can disagree at a
    year boundary; ``weekday`` runs from Sunday = 0.
    """
    seconds = staging_events.where(is_play()).select(
        start_time("ts").alias("start_time")).distinct()
    t = F.col("start_time")
    return seconds.select(
        "start_time", F.hour(t).alias("hour"), F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"), F.month(t).alias("month"), F.year(t).alias("year"),
        weekday_from_sunday(t).alias("weekday"))


def staging_from_tables(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Staging stand-ins from the stored log and catalog tables of ``source_dir``."""
    events = staging_events_from_log(tables.listen_events(spark, source_dir))
    return events, tables.song_catalog(spark, source_dir)


def build_songplays(spark: SparkSession, source_dir: str) -> DataFrame:
    """The songplays fact over the stored log and catalog of ``source_dir``."""
    events, songs = staging_from_tables(spark, source_dir)
    return songplays_rows(events, songs)


def build_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """The users dimension over the stored log of ``source_dir``."""
    events, _ = staging_from_tables(spark, source_dir)
    return users_rows(events)


def build_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The songs dimension over the stored catalog of ``source_dir``."""
    return songs_rows(tables.song_catalog(spark, source_dir))


def build_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    """The artists dimension over the stored catalog of ``source_dir``."""
    return artists_rows(tables.song_catalog(spark, source_dir))


def build_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """The time dimension over the stored log of ``source_dir``."""
    events, _ = staging_from_tables(spark, source_dir)
    return time_rows(events)
