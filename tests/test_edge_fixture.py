"""A hand-made delivery in the raw folder layout, loaded and built end to end.

The songs and plays below are made up for the test. Together they cover exact catalog
duplicates, one title under two song ids, plays in the same second, a play matching no catalog
row, NULL match keys, a logged-out play, a non-play page, ISO week 53 in January and coordinate
text that rounds to the same whole degree.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from starmart import schemas
from starmart.plans import star, warehouse
from starmart.plans.store import TableStore
from starmart.sources import event_log, files
from tests.conftest import norm_rows

SONG_KEYS = ["song_id", "title", "artist_id", "artist_name", "artist_location",
             "artist_latitude", "artist_longitude", "duration", "year"]
SONGS = [
    ("SO1", "Harbor", "AR1", "Northwind", "Leeds", 35.5, -90.5, 152.92, 0),
    ("SO1", "Harbor", "AR1", "Northwind", "Leeds", 35.5, -90.5, 152.92, 0),
    ("SO2", "Harbor", "AR1", "Northwind", "Leeds", 35.6, -90.5, 201.5, 1999),
    ("SO3", "Ember", "AR2", "Vela", "", None, None, 99.99, 2004),
    (None, "Untitled", "AR2", "Vela", "Oslo", None, None, 10.0, 2004),
    ("SO4", "Quiet", None, "Nobody", None, None, None, 60.0, 2010),
]
PLAY_KEYS = ["page", "userId", "level", "artist", "song", "sessionId", "ts"]
PLAYS = [
    ("NextSong", "1", "free", "Northwind", "Harbor", 10, 1541894399100),
    ("NextSong", "1", "free", "Northwind", "Harbor", 10, 1541894399999),
    ("NextSong", "1", "paid", "Vela", "Ember", 10, 1541894400000),
    ("NextSong", "2", "free", "Vela", "ember", 20, 1546214400000),
    ("NextSong", "2", "free", None, None, 20, 1546214400500),
    ("NextSong", "", "free", "Vela", "Untitled", 30, 1609632000000),
    ("Home", "3", "free", "Vela", "Ember", 40, 1582934400000),
]
CONSTANT_EVENT = {"auth": "Logged In", "firstName": "Ann", "gender": "F", "itemInSession": 0,
                  "lastName": "Lee", "length": 200.5, "location": "Town", "method": "PUT",
                  "registration": 1540000000000.0, "status": 200, "userAgent": "agent"}


def _write_delivery(root: str) -> None:
    for i, song in enumerate(SONGS):
        body = {"num_songs": 1, **dict(zip(SONG_KEYS, song))}
        path = os.path.join(root, "song_data", "A", "B", str(i), f"TRAB{i}.json")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            json.dump(body, fh)
    by_day: dict[str, list[str]] = {}
    for play in PLAYS:
        record = dict(zip(PLAY_KEYS, play)) | CONSTANT_EVENT
        day = dt.datetime.fromtimestamp(play[-1] / 1000, dt.UTC).date()
        by_day.setdefault(day.isoformat(), []).append(json.dumps(record))
    for day, lines in by_day.items():
        path = os.path.join(root, "log_data", day[:4], day[5:7], f"{day}-events.json")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")


def test_delivery_builds_the_expected_star(spark, scratch):
    _write_delivery(scratch)
    store = TableStore(spark, os.path.join(scratch, "warehouse"))
    lines = files.read_log_lines(spark, os.path.join(scratch, "log_data"))
    songs_files = files.read_song_files(spark, os.path.join(scratch, "song_data"))
    assert warehouse.load_event_lines(store, lines, event_log.default_event_paths(spark),
                                      "b", on_invalid="fail") == 7
    assert warehouse.load_song_files(store, songs_files, "b", on_invalid="fail") == 6
    events = store.read("staging_events", schemas.STAGING_EVENTS)
    songs = store.read("staging_songs", schemas.STAGING_SONGS)

    t = dt.datetime
    fact = [tuple(r)[:7] for r in star.songplays_rows(events, songs).collect()]
    assert sorted(fact, key=lambda r: r[0]) == [
        (0, t(2018, 11, 10, 23, 59, 59), 1, "free", "SO1", "AR1", 10),
        (1, t(2018, 11, 10, 23, 59, 59), 1, "free", "SO2", "AR1", 10),
        (2, t(2018, 11, 11, 0, 0, 0), 1, "paid", "SO3", "AR2", 10),
        (3, t(2021, 1, 3, 0, 0, 0), None, "free", None, "AR2", 30),
    ]
    assert norm_rows(star.time_rows(events).collect()) == norm_rows([
        (t(2018, 11, 10, 23, 59, 59), 23, 10, 45, 11, 2018, 6),
        (t(2018, 11, 11, 0, 0, 0), 0, 11, 45, 11, 2018, 0),
        (t(2018, 12, 31, 0, 0, 0), 0, 31, 1, 12, 2018, 1),
        (t(2021, 1, 3, 0, 0, 0), 0, 3, 53, 1, 2021, 0),
    ])
    users = {(r["user_id"], r["level"]) for r in star.users_rows(events).collect()}
    assert users == {(1, "free"), (1, "paid"), (2, "free"), (3, "free")}
    assert star.users_rows(events).count() == 4
    assert norm_rows((r["song_id"], r["duration"]) for r in star.songs_rows(songs).collect()) \
        == norm_rows([("SO1", 152), ("SO2", 201), ("SO3", 99), ("SO4", 60)])
    artists = norm_rows((r["artist_id"], r["location"], r["latitude"], r["longitude"])
                        for r in star.artists_rows(songs).collect())
    assert artists == norm_rows([("AR1", "Leeds", 36, -91), ("AR1", "Leeds", 36, -91),
                                 ("AR2", "", None, None), ("AR2", "Oslo", None, None)])
