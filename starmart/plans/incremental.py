"""Bringing a filled warehouse up to date from newly arrived files.

Only the new input is parsed. Each star table then gains the rows that a run over all input
would hold and the stored table does not; stored rows, fact ids included, stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.columns import file_date
from starmart.plans import star, warehouse
from starmart.plans.store import TableStore
from starmart.session import new_output_dir
from starmart.sources import tables


def rows_not_in(rows: DataFrame, known: DataFrame) -> DataFrame:
    """``rows`` that equal no row of ``known`` (NULLs equal), repeats kept."""
    same = [rows[c].eqNullSafe(known[c]) for c in rows.columns]
    return rows.join(known, same, "left_anti")


def update_warehouse(store: TableStore, lines: DataFrame, paths: DataFrame, files: DataFrame,
                     run_id: str) -> list[tuple[str, int, int, int]]:
    """Load new log ``lines`` and song ``files`` into the warehouse of ``store`` and add what
    they bring to the star tables, plays loaded earlier whose song arrives only now included.

    ``run_id`` names the delivery: repeating a run that finished adds nothing, and repeating one
    that stopped completes it. Returns each table's rows before the run, added and after it.
    """
    names = ["staging_events", "staging_songs", *warehouse.STAR_TABLES]
    before = {t: store.count(t) for t in names}
    if store.committed_rows("staging_events", run_id) is None:
        warehouse.load_event_lines(store, lines, paths, run_id)
    if store.committed_rows("staging_songs", run_id) is None:
        warehouse.load_song_files(store, files, run_id)

    new_events = store.read_batch("staging_events", run_id, schemas.STAGING_EVENTS)
    new_songs = store.read_batch("staging_songs", run_id, schemas.STAGING_SONGS)
    old_events = store.read("staging_events", schemas.STAGING_EVENTS, exclude=(run_id,))
    old_songs = store.read("staging_songs", schemas.STAGING_SONGS, exclude=(run_id,))

    if store.committed_rows("songplays", run_id) is None:
        # Of the plays loaded earlier only those that name a new song can add to the fact.
        titles = new_songs.select(F.col("artist_name").alias("artist"),
                                  F.col("title").alias("song")).distinct()
        old_events = old_events.join(titles, ["artist", "song"], "left_semi")
        tuples = star.songplay_tuples(new_events, old_songs.unionByName(new_songs)).unionByName(
            star.songplay_tuples(old_events, new_songs)).distinct()
        warehouse.append_new_tuples(store, tuples, run_id)
    for table, rows in (("users", star.users_rows(new_events)),
                        ("songs", star.songs_rows(new_songs)),
                        ("time", star.time_rows(new_events))):
        if store.committed_rows(table, run_id) is None:
            known = store.read(table, schemas.TABLES[table])
            store.write(table, rows_not_in(rows, known), run_id)
    if store.committed_rows("artists", run_id) is None:
        # Artists are told apart by their coordinates as text, which the stored table no longer
        # has, so new ones are compared with the songs loaded earlier.
        columns = ["artist_id", "artist_name", "artist_location", "artist_latitude",
                   "artist_longitude"]
        fresh = rows_not_in(new_songs.select(*columns), old_songs.select(*columns))
        store.write("artists", star.artists_rows(fresh), run_id)
    after = {t: store.count(t) for t in names}
    return [(t, before[t], after[t] - before[t], after[t]) for t in names]


def incremental_etl(spark: SparkSession, source_dir: str,
                    cutoff: str = warehouse.DEFAULT_CUTOFF) -> DataFrame:
    """Fill a warehouse from the log and song files of ``source_dir`` dated up to ``cutoff``,
    then bring it up to date with all others; returns what that added to each table."""
    store = TableStore(spark, new_output_dir(spark, "etl-incremental"))
    day = F.lit(cutoff).cast("date")
    lines, files = tables.event_lines(spark, source_dir), tables.catalog_files(spark, source_dir)
    paths = tables.event_paths(spark, source_dir)
    old_line = F.coalesce(file_date("file") <= day, F.lit(False))
    old_file = F.coalesce(F.to_date("delivered_at") <= day, F.lit(False))
    warehouse.run_etl_rows(store, lines.where(old_line), paths, files.where(old_file), "initial")
    rows = update_warehouse(store, lines.where(~old_line), paths, files.where(~old_file),
                            f"after-{cutoff}")
    return spark.createDataFrame(
        rows, "table_name string, n_before bigint, n_added bigint, n_after bigint")
