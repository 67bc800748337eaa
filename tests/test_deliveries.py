"""Raw folders, late deliveries, missing tables and the flat table."""

from __future__ import annotations

import os

import pytest

from starmart import schemas
from starmart.plans import flat, incremental, warehouse
from starmart.plans.store import TableStore
from starmart.sources import files, tables
from tests.conftest import norm_rows

STORED = ["staging_events", "staging_songs", *warehouse.STAR_TABLES]


def stored_rows(store, table):
    columns = [c for c in schemas.TABLES[table].fieldNames() if c != "songplay_id"]
    return norm_rows(store.read(table, schemas.TABLES[table]).select(*columns).collect())


def test_lines_of_a_large_file_are_numbered_across_splits(spark, scratch):
    # Made-up lines: blank ones, carriage returns and other line separators inside a line.
    lines = [["", "a\rb", "c\r", "d\u2028e", f"{i:04d}" * (i % 40)][i % 5] for i in range(5000)]
    os.makedirs(f"{scratch}/2027/01")
    with open(f"{scratch}/2027/01/large.json", "w", encoding="utf-8", newline="") as file:
        file.write("\n".join(lines) + "\n")
    with open(f"{scratch}/small.json", "w", encoding="utf-8") as file:
        file.write("one\ntwo")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        rows = files.read_log_lines(spark, scratch).collect()
        parts = spark.read.option("recursiveFileLookup", "true").text(
            scratch, lineSep="\n").rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert parts > 3
    large = sorted((r.line_no, r.line) for r in rows if r.file.endswith("large.json"))
    assert large == list(enumerate(lines, 1))
    assert sorted((r.line_no, r.line) for r in rows if r.file.endswith("small.json")) == [
        (1, "one"), (2, "two")]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_late_deliveries_end_with_the_tables_of_a_full_run(spark, folder, scratch, request):
    source = request.getfixturevalue(folder)
    full = TableStore(spark, f"{scratch}/full")
    warehouse.run_etl_into(full, spark, source, "all")

    store = TableStore(spark, f"{scratch}/updated")
    lines, songs = tables.event_lines(spark, source), tables.catalog_files(spark, source)
    paths = tables.event_paths(spark, source)
    # The first run has every second line but few songs, so later songs match earlier plays.
    first_lines, first_songs = "line_no % 2 = 0", "crc32(path) % 4 = 0"
    warehouse.run_etl_rows(store, lines.where(first_lines), paths, songs.where(first_songs), "1")
    plays = {tuple(r) for r in store.read("songplays", schemas.SONGPLAYS).collect()}
    late = (lines.where(f"NOT {first_lines}"), paths, songs.where(f"NOT {first_songs}"), "2")
    incremental.update_warehouse(store, *late)
    for table in STORED:
        assert stored_rows(store, table) == stored_rows(full, table), table
    after = store.read("songplays", schemas.SONGPLAYS).collect()
    assert plays <= {tuple(r) for r in after}
    assert len({r.songplay_id for r in after}) == len(after)
    assert all(added == 0 for _, _, added, _ in incremental.update_warehouse(store, *late))


def test_only_missing_tables_are_created(spark, scratch):
    store = TableStore(spark, scratch)
    users = spark.createDataFrame([(1, "Ann", "Lee", "F", "free")], schemas.USERS)
    store.write("users", users, "first")
    made = warehouse.create_missing_tables(store)
    assert {t: created for t, created, _, _ in made} == {t: t != "users" for t in STORED}
    assert ("users", False, 5, 1) in made and ("time", True, 7, 0) in made
    assert not any(created for _, created, _, _ in warehouse.create_missing_tables(store))


def test_flat_table_keeps_each_play_once(spark, sf0001):
    play = lambda i, user, song, artist: (i, None, user, "free", song, artist, 1, "x", "y")
    plays = spark.createDataFrame(
        [play(0, 1, "S1", "A1"), play(1, None, "S1", None), play(2, 2, "S2", "A2")],
        schemas.SONGPLAYS)
    users = spark.createDataFrame(
        [(1, "Ann", None, "F", "free"), (1, "Ann", "Lee", "F", "free"),
         (1, "Zoe", "Lee", "F", "paid")], schemas.USERS)
    songs = spark.createDataFrame(
        [("S1", "a", "A1", 1999, None), ("S1", "b", "A1", 1990, None)], schemas.SONGS)
    artists = spark.createDataFrame([("A1", "é", None, None, None), ("A1", "z", "here", None, None)],
                                    schemas.ARTISTS)
    rows = flat.flat_songplays(plays, users, songs, artists,
                               spark.createDataFrame([], schemas.TIME)).collect()
    found = {r.songplay_id: (r.first_name, r.last_name, r.title, r.song_year, r.artist_name, r.hour)
             for r in rows}
    assert len(rows) == 3 and found == {
        0: ("Ann", "Lee", "b", 1990, "é", None), 1: (None, None, "b", 1990, None, None),
        2: (None,) * 6}
    stored = flat.denormalize_songplays(spark, sf0001)
    assert stored.count() == stored.select("songplay_id").distinct().count() > 0
    assert stored.where("hour IS NULL AND start_time IS NOT NULL").count() == 0
