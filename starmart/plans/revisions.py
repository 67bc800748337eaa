"""Correcting a stored warehouse after song files were revised.

The warehouse keeps its catalog with the time each row was delivered. A revision replaces all rows
of its song. Only what depends on revised songs is built again: their plays, their rows in ``songs``
and the artists they name now or named before. Every table is brought to its right state from
whatever it holds, so a run that stopped is simply run again, and a repeated run writes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.columns import is_play, truncate_to_whole
from starmart.operators.dense_index import dense_index
from starmart.plans import star
from starmart.plans.compare import count_differences, row_differences
from starmart.plans.store import TableStore
from starmart.plans.warehouse import next_songplay_id
from starmart.session import new_output_dir, stored
from starmart.sources import tables
from starmart.sources.catalog_files import parse_catalog_files


def latest_rows(catalog: DataFrame) -> DataFrame:
    """The distinct rows of each song's latest delivery, all of them if several tie. Rows without a
    delivery time are the oldest; rows without a song id all stay."""
    latest = catalog.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(
        F.max("delivered_at").alias("latest"))
    return catalog.join(latest, "song_id", "left").where(
        F.col("song_id").isNull() | F.col("delivered_at").eqNullSafe(F.col("latest"))).select(
            *catalog.columns).distinct()


def replace_rows(store: TableStore, table: str, keys: DataFrame, rows: DataFrame
                 ) -> tuple[int, int]:
    """Make ``rows`` the only rows of ``table`` that have one of ``keys`` (one column, distinct).
    Returns how many rows that removed and added; nothing is written if both are 0."""
    names, key = schemas.TABLES[table].names, keys.columns[0]
    current = store.read(table, schemas.TABLES[table])
    old = current.join(keys, key, "left_semi").select(*names)
    removed, added = count_differences(row_differences(old, rows))
    if removed or added:
        others = current.join(keys, key, "left_anti").select(*names)
        store.write(table, others.unionByName(rows), uuid.uuid4().hex, mode="overwrite")
    return removed, added


def correct_songplays(store: TableStore, staging_events: DataFrame, revised: DataFrame,
                      songs: DataFrame) -> tuple[int, int]:
    """Make the plays of the ``revised`` song ids those that match ``songs``, their rows now. Plays
    that still match keep their id. Returns how many rows that removed and added."""
    fact = store.read("songplays", schemas.SONGPLAYS)
    titles = songs.select(F.col("artist_name").alias("artist"), F.col("title").alias("song")).distinct()
    named = staging_events.where(is_play()).join(titles, ["artist", "song"], "left_semi")
    now = star.songplay_tuples(named, songs).withColumn("songplay_id", F.lit(None).cast("long"))
    before = fact.join(revised, "song_id", "left_semi")
    either = before.withColumn("matches", F.lit(False)).unionByName(
        now.withColumn("matches", F.lit(True)))
    plays = stored(either.groupBy(*star.SONGPLAY_COLUMNS).agg(
        F.min("songplay_id").alias("songplay_id"), F.count("songplay_id").alias("n_before"),
        F.max("matches").alias("matches")), "revised-plays")
    is_new = F.col("songplay_id").isNull()
    stays = F.when(F.col("matches") & ~is_new, 1).otherwise(0)
    removed, added = plays.agg(F.coalesce(F.sum(F.col("n_before") - stays), F.lit(0)),
                               F.count_if(is_new)).first()
    if removed or added:
        fresh = dense_index(plays.where(is_new).select(*star.SONGPLAY_COLUMNS),
                            star.SONGPLAY_COLUMNS, "songplay_id", start=next_songplay_id(store))
        parts = [fact.join(revised, "song_id", "left_anti"), plays.where("matches").where(~is_new),
                 fresh]
        others, kept, fresh = [p.select(*fact.columns) for p in parts]
        store.write("songplays", others.union(kept).union(fresh), uuid.uuid4().hex,
                    mode="overwrite")
    return removed, added


def apply_revisions(store: TableStore, staging_events: DataFrame, files: DataFrame
                    ) -> list[tuple[str, int, int, int, int]]:
    """Bring ``songplays``, ``songs`` and ``artists`` of ``store`` in line with song ``files``
    delivered since its ``catalog`` was stored; invalid files and those without a song id are skipped.

    Each table then holds the rows that a build over ``staging_events`` and the corrected catalog
    gives. Returns each table's rows before, removed, added and after.
    """
    names = ["songplays", "songs", "artists"]
    before = {t: store.count(t) for t in names}
    updates = stored(parse_catalog_files(files).where(
        F.col("reason").isNull() & F.col("song_id").isNotNull()).select(
            *schemas.CATALOG.names), "revisions")
    revised = updates.select("song_id").distinct()
    old = store.read("catalog", schemas.CATALOG)
    new = stored(latest_rows(old.unionByName(updates)), "catalog")
    songs = new.join(revised, "song_id", "left_semi")
    artists = old.join(revised, "song_id", "left_semi").select("artist_id").union(
        songs.select("artist_id")).distinct()

    changes = {
        "songplays": correct_songplays(store, staging_events, revised, songs),
        "songs": replace_rows(store, "songs", revised, star.songs_rows(songs)),
        "artists": replace_rows(store, "artists", artists, star.artists_rows(
            new.join(artists, "artist_id", "left_semi"))),
    }
    # The catalog comes last: until then, a repeated run still finds the artists named before.
    if any(count_differences(row_differences(old.distinct(), new))):
        store.write("catalog", new, uuid.uuid4().hex, mode="overwrite")
    return [(t, before[t], *changes[t], store.count(t)) for t in names]


def apply_catalog_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the plays, songs and artists of ``source_dir``, then correct them by its later song
    files; returns what that changed in each table."""
    store = TableStore(spark, new_output_dir(spark, "revisions"))
    events, songs = star.staging_from_tables(spark, source_dir)
    catalog = songs.withColumn("duration", truncate_to_whole("duration")).withColumn(
        "delivered_at", F.lit(None).cast("timestamp_ntz")).select(*schemas.CATALOG.names)
    for table, rows in (("catalog", catalog), ("songplays", star.songplays_rows(events, songs)),
                        ("songs", star.songs_rows(songs)), ("artists", star.artists_rows(songs))):
        store.write(table, rows, "build")
    return spark.createDataFrame(
        apply_revisions(store, events, tables.catalog_files(spark, source_dir)),
        "table_name string, n_before bigint, n_removed bigint, n_added bigint, n_after bigint")
