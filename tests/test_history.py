"""Plays against the catalog of their time, and the compacted fact, by brute force."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.operators.layout import spread_over_buckets
from starmart.plans import history, layout, star
from starmart.plans.store import TableStore
from starmart.sources import tables
from starmart.sources.catalog_files import parse_catalog_files


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_plays_meet_the_catalog_of_their_time(spark, folder, request):
    source = request.getfixturevalue(folder)
    catalog = [r.asDict() | {"revised_at": None} for r in tables.song_catalog(spark, source).collect()]
    parsed = parse_catalog_files(tables.catalog_files(spark, source))
    updates = [r.asDict() | {"revised_at": r.delivered_at} for r in parsed.collect()
               if r.reason is None and r.song_id is not None]
    by_name: dict = {}
    for song in catalog + updates:
        if song["artist_name"] is not None and song["title"] is not None:
            by_name.setdefault((song["artist_name"], song["title"]), []).append(song)

    def holds(song, at):
        times = [u["revised_at"] for u in updates
                 if u["song_id"] == song["song_id"] and u["revised_at"] <= at]
        return song["song_id"] is None or song["revised_at"] == max(times, default=None)

    expected = set()
    for e in tables.listen_events(spark, source).where("page = 'NextSong' AND ts IS NOT NULL").collect():
        at = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=e.ts // 1000)
        for song in by_name.get((e.artist, e.song), []):
            if holds(song, at):
                expected.add((at, int(e.user_id) if e.user_id else None, e.level, song["song_id"],
                              song["artist_id"], e.session_id, e.location, e.user_agent, song["year"],
                              None if song["duration"] is None else int(song["duration"]),
                              song["revised_at"]))
    got = history.songplays_as_of(spark, source).collect()
    assert len(got) == len(expected)
    assert {(*r[:9], None if r[9] is None else int(r[9]), r[10]) for r in got} == expected


def test_compaction_keeps_rows_and_serves_both_lookups(spark, sf001, scratch):
    store = TableStore(spark, scratch)
    plays = star.build_songplays(spark, sf001).withColumn("start_date", F.to_date("start_time"))
    store.write("songplays", plays, "daily", partition_by=("start_date",))
    files = layout.compact_songplays_into(store, n_files=16).collect()
    after = store.read("songplays", plays.schema)
    assert sorted(map(tuple, after.collect()), key=str) == sorted(map(tuple, plays.collect()), key=str)
    assert sorted(f.file_no for f in files) == list(range(16))
    assert max(f.n_rows for f in files) - min(f.n_rows for f in files) <= 1
    for column in ("user_id", "start_time"):
        values = {r[0] for r in plays.select(column).distinct().collect()} - {None}
        read = sum(f[f"min_{column}"] <= v <= f[f"max_{column}"] for f in files for v in values)
        assert read / len(values) <= 2 * 4


def test_a_hot_bucket_has_several_writers(spark):
    rows = spark.range(9000).select(F.when(F.col("id") < 6000, 7).otherwise(F.col("id")).cast("int")
                                    .alias("user_id"), "id")
    spread = spread_over_buckets(rows, "user_id", 8)
    sizes = spread.groupBy(F.spark_partition_id().alias("task")).count().collect()
    hot = spread.where("user_id = 7").groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert spread.count() == 9000 and len(hot) > 2
    assert max(Counter({r.task: r["count"] for r in sizes}).values()) < 5000
