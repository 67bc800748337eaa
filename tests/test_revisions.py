"""Revised songs correct a stored warehouse; two warehouses are compared row by row."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.plans import compare, revisions, star
from starmart.plans.store import TableStore
from starmart.sources import tables
from starmart.sources.catalog_files import parse_catalog_files

NAMES = ["songplays", "songs", "artists"]


def corrected_catalog(catalog, files):
    """The catalog after all valid deliveries, worked out row by row."""
    columns = schemas.STAGING_SONGS.names
    updates = [r.asDict() for r in parse_catalog_files(files).where(
        "reason IS NULL AND song_id IS NOT NULL").collect()]
    latest = {}
    for r in updates:
        latest[r["song_id"]] = max(latest.get(r["song_id"], r["delivered_at"]), r["delivered_at"])
    rows = [tuple(None if r[c] is None else int(r[c]) if c == "duration" else r[c] for c in columns)
            for r in (row.asDict() for row in catalog.collect()) if r["song_id"] not in latest]
    rows += [tuple(None if r[c] is None else int(r[c]) if c == "duration" else r[c] for c in columns)
             for r in updates if r["delivered_at"] == latest[r["song_id"]]]
    ddl = ", ".join(f"{f.name} {'bigint' if f.name == 'duration' else f.dataType.simpleString()}"
                    for f in schemas.STAGING_SONGS.fields)
    return catalog.sparkSession.createDataFrame(rows, ddl)


def held(rows):
    return Counter(tuple(r) for r in rows.drop("songplay_id").collect())


def check_revisions(spark, scratch, events, catalog, files):
    store = TableStore(spark, scratch)
    build = lambda songs: {"songplays": star.songplays_rows(events, songs),
                           "songs": star.songs_rows(songs), "artists": star.artists_rows(songs)}
    for table, rows in build(catalog).items():
        store.write(table, rows, "build")
    store.write("catalog", catalog.withColumn("duration", F.floor("duration").cast("decimal(18,0)"))
                .withColumn("delivered_at", F.lit(None).cast("timestamp_ntz"))
                .select(*schemas.CATALOG.names), "build")
    read = lambda t: store.read(t, schemas.TABLES[t])
    before = {t: held(read(t)) for t in NAMES}
    ids = {tuple(r)[1:]: r.songplay_id for r in read("songplays").collect()}

    changed = revisions.apply_revisions(store, events, files)
    expected = {t: held(rows) for t, rows in build(corrected_catalog(catalog, files)).items()}
    for table in NAMES:
        assert held(read(table)) == expected[table], table
    assert changed == [(t, before[t].total(), (before[t] - expected[t]).total(),
                        (expected[t] - before[t]).total(), expected[t].total()) for t in NAMES]
    after = read("songplays").collect()
    assert len({r.songplay_id for r in after}) == len(after)
    assert all(ids.get(tuple(r)[1:], r.songplay_id) == r.songplay_id for r in after)

    commits = len(store.commits())
    again = revisions.apply_revisions(store, events, files)
    assert all(removed == added == 0 for _, _, removed, added, _ in again)
    assert len(store.commits()) == commits
    return changed


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_revised_tables_equal_a_new_build(spark, folder, scratch, request):
    source = request.getfixturevalue(folder)
    changed = check_revisions(spark, scratch, *star.staging_from_tables(spark, source),
                              tables.catalog_files(spark, source))
    assert any(removed and added for _, _, removed, added, _ in changed)


def test_a_retitled_song_loses_and_finds_plays(spark, scratch):
    song = lambda i, title, artist="A1": (1, artist, None, None, "", "Ann", i, title, 9.0, 2000)
    catalog = spark.createDataFrame(
        [song("S1", "old"), song("S2", "kept", "A2"), song(None, "nameless", None)],
        "num_songs int, artist_id string, artist_latitude string, artist_longitude string, "
        "artist_location string, artist_name string, song_id string, title string, "
        "duration double, year int")
    play = lambda second, title: {"page": "NextSong", "artist": "Ann", "song": title,
                                  "ts": 1000 * second, "user_id": 1, "session_id": 1}
    events = spark.createDataFrame(
        [play(i, t) for i, t in enumerate(["old", "new", "kept", "nameless", "older"])],
        schemas.STAGING_EVENTS)
    keys = [f.name for f in schemas.STAGING_SONGS.fields]
    body = lambda title: json.dumps(dict(zip(keys, song("S1", title))))
    files = spark.createDataFrame(
        [("a", body("older"), 1), ("a", body("new"), 2), ("b", "{", 3)],
        "path string, body string, day int").selectExpr(
            "path", "body", "make_timestamp_ntz(2027, 1, day, 0, 0, 0) AS delivered_at")
    assert check_revisions(spark, scratch, events, catalog, files) == [
        ("songplays", 3, 1, 1, 3), ("songs", 2, 1, 1, 2), ("artists", 2, 0, 0, 2)]


def test_differences_count_copies(spark, scratch):
    user = lambda i, name: (i, name, None, "F", "free")
    sides = []
    for name, rows in (("a", [user(1, "Ann")] * 3 + [user(2, None)]),
                       ("b", [user(1, "Ann"), user(2, None), user(3, "ann")])):
        store = TableStore(spark, f"{scratch}/{name}")
        store.write("users", spark.createDataFrame(rows, schemas.USERS), "1")
        sides.append(store)
    report = TableStore(spark, f"{scratch}/report")
    found = {r[0]: r[1:] for r in compare.compare_stores(*sides, report, "ab")}
    assert found == {t: (0,) * 5 for t in found} | {"users": (4, 3, 2, 2, 1)}
    swapped = {r[0]: r[1:] for r in compare.compare_stores(*sides[::-1], report, "ba")}
    assert swapped["users"] == (3, 4, 2, 1, 2)
    schema = schemas.USERS.fields + schemas.struct(
        [("n_missing", "bigint"), ("n_surplus", "bigint")]).fields
    rows = report.read_batch("users_differences", "ab", type(schemas.USERS)(schema)).collect()
    assert sorted(map(tuple, rows)) == [(*user(1, "Ann"), 2, 0), (*user(3, "ann"), 0, 1)]
