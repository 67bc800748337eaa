"""Loads, warehouse jobs and audits against reference SQL, plus behaviour checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.plans import audit, reference_sql, star, warehouse
from starmart.plans.store import TableStore
from starmart.sources import event_log
from tests.conftest import assert_same_rows, duck, norm_rows

JOBS = {
    "load_staging_events": warehouse.load_staging_events,
    "validate_event_lines": event_log.validate_event_lines,
    "load_staging_songs": warehouse.load_staging_songs,
    "quarantine_catalog_files": warehouse.quarantine_catalog_files,
    "json_key_report": event_log.json_key_report,
    "scan_log_prefix": event_log.scan_log_prefix,
    "late_events": warehouse.late_events,
    "redelivered_events": warehouse.redelivered_events,
    "dedupe_staging_events": warehouse.dedupe_staging_events,
    "partition_events_by_day": warehouse.partition_events_by_day,
    "audit_primary_keys": audit.audit_primary_keys,
    "audit_foreign_keys": audit.audit_foreign_keys,
    "load_staging": warehouse.load_staging,
    "populate_star": warehouse.populate_star,
    "incremental_songplays_append": warehouse.incremental_songplays_append,
    "upsert_catalog": warehouse.upsert_catalog,
}


def test_rejected_lines_have_reasons(spark, odd):
    reasons = {r["reason"] for r in event_log.validate_event_lines(spark, odd).collect()}
    assert {"not_json", "repeated_key", "bad_value"} <= reasons


def test_hand_made_lines(spark, scratch):
    # Made-up log lines for the test: one good line and one line per way of failing.
    good = ('{"artist":"A","auth":"Logged In","firstName":"X","gender":"F","itemInSession":0,'
            '"lastName":"Y","length":152.92,"level":"free","location":"L","method":"PUT",'
            '"page":"NextSong","registration":1600000000000.0,"sessionId":7,"song":"S",'
            '"status":"200","ts":1793566015052,"userAgent":"\\"ua\\/1\\"","userId":""}')
    lines = [
        ("f", 1, good),
        ("f", 2, "   "),
        ("f", 3, good[:40]),
        ("f", 4, good.replace('"userId":""', '"userId":"abc"')),
        ("f", 5, good.replace('"sessionId":7', '"sessionId":3000000000')),
        ("f", 6, good.replace('"ts":1793566015052', '"ts":1,"ts":2')),
        ("f", 7, good + " trailing"),
        ("f", 8, good.replace('"userId":""', '"userID":"5"')),
    ]
    df = spark.createDataFrame(lines, "file string, line_no int, line string")
    parsed = event_log.parse_event_lines(df, event_log.default_event_paths(spark))
    got = {r["line_no"]: (r["reason"], r["column_name"]) for r in parsed.collect()}
    assert got == {1: (None, None), 2: ("blank", None), 3: ("not_json", None),
                   4: ("bad_value", "user_id"), 5: ("bad_value", "session_id"),
                   6: ("repeated_key", None), 7: ("not_json", None), 8: (None, None)}
    row = event_log.staging_events_from_parsed(parsed).where(F.col("user_id").isNull()).first()
    assert row["length"] == 152 and row["status"] == 200 and row["user_agent"] == '"ua/1"'


def test_strict_load_fails_on_bad_lines(spark, odd, scratch):
    from starmart.sources import tables
    store = TableStore(spark, scratch)
    with pytest.raises(warehouse.InvalidInputError):
        warehouse.load_event_lines(store, tables.event_lines(spark, odd),
                                   tables.event_paths(spark, odd), "b1", on_invalid="fail")
    assert store.commits() == []


def test_second_run_appends_a_copy(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    first = dict(warehouse.run_etl_into(store, spark, sf0001, "run-1"))
    second = dict(warehouse.run_etl_into(store, spark, sf0001, "run-2"))
    assert second == {t: 2 * n for t, n in first.items()}
    ids = [r[0] for r in store.read("songplays", schemas.SONGPLAYS).select("songplay_id")
           .collect()]
    assert sorted(ids) == list(range(len(ids)))


def test_run_etl_equals_builds_over_loaded_staging(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    got = dict(warehouse.run_etl_into(store, spark, sf0001, "run"))
    events = store.read("staging_events", schemas.STAGING_EVENTS)
    songs = store.read("staging_songs", schemas.STAGING_SONGS)
    expected = {
        "songplays": star.songplay_tuples(events, songs).count(),
        "users": star.users_rows(events).count(),
        "songs": star.songs_rows(songs).count(),
        "artists": star.artists_rows(songs).count(),
        "time": star.time_rows(events).count(),
    }
    assert {t: got[t] for t in expected} == expected
    assert got["staging_events"] > 0 and got["staging_songs"] > 0


def test_replace_day_keeps_other_days(spark, sf0001):
    day = warehouse.DEFAULT_REPLACE_DAY
    got = warehouse.replace_songplays_day(spark, sf0001, day)
    ids = [r[0] for r in got.select("songplay_id").collect()]
    assert len(ids) == len(set(ids))
    sql = (f"SELECT * EXCLUDE (songplay_id) FROM ({reference_sql('build_songplays')}) "
           f"WHERE CAST(start_time AS DATE) = DATE '{day}'")
    assert_same_rows(got.drop("songplay_id"), duck(sf0001), sql)


def test_star_layout_join_needs_no_shuffle(spark, sf0001, scratch):
    events, songs = star.staging_from_tables(spark, sf0001)
    counts = dict(warehouse.store_star_layout_into(spark, "layout_test", scratch, events, songs,
                                                   buckets=4))
    assert counts["songplays"] == star.songplay_tuples(events, songs).count()
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table("layout_test.songplays").join(spark.table("layout_test.users"),
                                                           "user_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "Exchange" not in plan, plan
    assert norm_rows(spark.table("layout_test.users").collect()) == norm_rows(
        star.users_rows(events).collect())


def test_repeated_append_adds_nothing(spark, sf0001, scratch):
    from starmart.functions.columns import file_date
    from starmart.sources import tables
    store = TableStore(spark, scratch)
    log = tables.listen_events(spark, sf0001)
    songs = tables.song_catalog(spark, sf0001)
    old = file_date("source_file") <= F.lit("2026-12-15").cast("date")
    store.write("songplays", star.songplays_rows(
        star.staging_events_from_log(log.where(old)), songs), "initial")
    new_events = star.staging_events_from_log(log.where(~old))
    added = warehouse.append_new_songplays(store, new_events, songs, "append-1")
    again = warehouse.append_new_songplays(store, new_events, songs, "append-2")
    assert added > 0 and again == 0
    ids = sorted(r[0] for r in store.read("songplays", schemas.SONGPLAYS)
                 .select("songplay_id").collect())
    assert ids == list(range(len(ids)))
