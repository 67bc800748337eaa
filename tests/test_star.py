"""The five star-table builds against their reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from starmart.plans import reference_sql, star
from tests.conftest import assert_same_rows, duck

BUILDS = {
    "build_songplays": star.build_songplays,
    "build_users": star.build_users,
    "build_songs": star.build_songs,
    "build_artists": star.build_artists,
    "build_time": star.build_time,
}

SCHEMAS = {
    "build_songplays": "songplay_id bigint, start_time timestamp_ntz, user_id int, level string, "
                       "song_id string, artist_id string, session_id int, location string, "
                       "user_agent string",
    "build_users": "user_id int, first_name string, last_name string, gender string, "
                   "level string",
    "build_songs": "song_id string, title string, artist_id string, year int, "
                   "duration decimal(18,0)",
    "build_artists": "artist_id string, name string, location string, latitude decimal(18,0), "
                     "longitude decimal(18,0)",
    "build_time": "start_time timestamp_ntz, hour int, day int, week int, month int, year int, "
                  "weekday int",
}


@pytest.mark.parametrize("name", sorted(BUILDS))
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_build_matches_reference(spark, name, folder, request):
    source = request.getfixturevalue(folder)
    df = BUILDS[name](spark, source)
    got_types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got_types == SCHEMAS[name]
    assert_same_rows(df, duck(source), reference_sql(name))


def test_songplay_ids_are_dense(spark, sf001):
    df = star.build_songplays(spark, sf001)
    ids = sorted(r[0] for r in df.select("songplay_id").collect())
    assert ids == list(range(len(ids)))


def test_time_ignores_session_zone(spark, sf0001):
    before = sorted(star.build_time(spark, sf0001).collect(), key=repr)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = sorted(star.build_time(spark, sf0001).collect(), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
