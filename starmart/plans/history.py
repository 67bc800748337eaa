"""Plays matched with the catalog as it stood when the song was played."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.columns import is_play, start_time, truncate_to_whole
from starmart.operators.match import split_hot_keys_match
from starmart.plans.star import SONGPLAY_COLUMNS, staging_events_from_log
from starmart.session import stored
from starmart.sources import tables
from starmart.sources.catalog_files import parse_catalog_files

_SONG = ["song_id", "artist_id", "artist_name", "title", "year", "duration"]


def catalog_versions(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Every state of every song: its columns with ``revised_at`` (NULL for the original catalog)
    and ``replaced_at``, when the next delivery of the same song took its place (NULL: never)."""
    parsed = parse_catalog_files(files).where(F.col("reason").isNull() & F.col("song_id").isNotNull())
    updates = stored(parsed.select(*_SONG, F.col("delivered_at").alias("revised_at")), "revisions")
    original = catalog.select(*_SONG[:-1], truncate_to_whole("duration").alias("duration"),
                              F.lit(None).cast("timestamp_ntz").alias("revised_at"))
    following = F.lead("revised_at").over(Window.partitionBy("song_id").orderBy("revised_at"))
    first = updates.groupBy("song_id").agg(F.min("revised_at").alias("replaced_at"))
    times = updates.select("song_id", "revised_at").distinct().withColumn("replaced_at", following)
    return original.join(first, "song_id", "left").unionByName(
        updates.join(times, ["song_id", "revised_at"])).distinct()


def songplays_as_of_rows(log: DataFrame, catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct plays with the song that carried their artist and title when they started, its year
    and duration then, and when that state was delivered."""
    plays = stored(staging_events_from_log(log).where(
        is_play() & F.col("ts").isNotNull() & F.col("artist").isNotNull()
        & F.col("song").isNotNull()).select(
            start_time("ts").alias("start_time"), "user_id", "level", "session_id", "location",
            "user_agent", "artist", "song").distinct(), "plays")
    versions = catalog_versions(catalog, files).dropna(subset=["artist_name", "title"])
    matched = split_hot_keys_match(plays, versions, told_apart_by=plays.columns)
    holds = (F.coalesce(F.col("revised_at") <= F.col("start_time"), F.lit(True))
             & F.coalesce(F.col("start_time") < F.col("replaced_at"), F.lit(True)))
    return matched.where(holds).select(*SONGPLAY_COLUMNS, "year", "duration", "revised_at").distinct()


def songplays_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored plays against the catalog and its later deliveries, each revision counting only
    from its delivery on."""
    return songplays_as_of_rows(tables.listen_events(spark, source_dir),
                                tables.song_catalog(spark, source_dir),
                                tables.catalog_files(spark, source_dir))
