"""A song holding a third of all plays: the play/catalog join splits it, results stay exact."""

from __future__ import annotations

import datetime as dt

from starmart import schemas
from starmart.plans import ml, star
from tests.conftest import norm_rows

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _skewed_log(spark, n: int = 6000):
    # Made-up plays: a third of them name one hit song; the rest spread over 400 songs.
    rows = []
    for i in range(n):
        hit = i % 3 == 0
        artist, song = (("Hit Artist", "Hit Song") if hit
                        else (f"Artist {i % 400}", f"Song {i % 400}"))
        rows.append((f"f{i % 7}", artist, "Logged In", "A", "F", i % 50, "B", 200.0,
                     "free" if i % 2 else "paid", "L", "PUT", "NextSong", 1.0, i // 20, song,
                     200, 1_793_000_000_000 + i * 1000, "ua", str(i % 97)))
    return spark.createDataFrame(rows, schemas.LISTEN_EVENTS)


def _catalog(spark):
    rows = [("f", 1, "ARHIT", None, None, "", "Hit Artist", "SOHIT", "Hit Song", 200.0, 2000),
            ("f", 1, "ARHIT", None, None, "", "Hit Artist", "SOHIT2", "Hit Song", 201.0, 2000)]
    rows += [("f", 1, f"AR{i}", None, None, "", f"Artist {i}", f"SO{i}", f"Song {i}", 100.0, 0)
             for i in range(400)]
    return spark.createDataFrame(rows, schemas.struct([
        ("source_file", "string"), ("num_songs", "int"), ("artist_id", "string"),
        ("artist_latitude", "string"), ("artist_longitude", "string"),
        ("artist_location", "string"), ("artist_name", "string"), ("song_id", "string"),
        ("title", "string"), ("duration", "double"), ("year", "int")]))


def test_hot_song_is_split_and_result_exact(spark):
    previous = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    try:
        log = _skewed_log(spark)
        events = star.staging_events_from_log(log)
        tuples = star.songplay_tuples(events, _catalog(spark))
        got = tuples.collect()
        plan = tuples._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    # The hot song's plays are spread over several salts, so the join runs on the salt as well;
    # adaptive execution must not need to split anything further.
    joins = [line for line in plan.splitlines() if "SortMergeJoin" in line]
    assert joins and all("__salt" in line for line in joins), plan
    assert "skew=true" not in plan
    # Every play matches; the hit song matches two song ids, so its plays count twice.
    epoch = dt.datetime(1970, 1, 1)
    expected = set()
    for r in log.collect():
        ids = ["SOHIT", "SOHIT2"] if r["song"] == "Hit Song" else [f"SO{r['song'].split()[1]}"]
        for sid in ids:
            expected.add((epoch + dt.timedelta(seconds=r["ts"] // 1000), int(r["user_id"]),
                          r["level"], sid, "ARHIT" if sid.startswith("SOHIT") else f"AR{sid[2:]}",
                          r["session_id"], r["location"], r["user_agent"]))
    assert norm_rows(got) == norm_rows(expected)


def test_salts_do_not_depend_on_row_order(spark):
    # Both jobs match plays that come out of a shuffle, where a task that runs again can see its
    # rows in another order: a row number would then send a play to another task.
    log, catalog = _skewed_log(spark, 600), _catalog(spark)
    for matched in (star.songplay_tuples(star.staging_events_from_log(log), catalog),
                    ml.play_counts(log, catalog)):
        plan = matched._jdf.queryExecution().analyzed().toString()
        assert "__salt" in plan and "monotonically_increasing_id" not in plan
