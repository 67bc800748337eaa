"""Rules that a few hand-written rows can decide. All log rows and songs are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators.graph import connected_components, pagerank
from starmart.operators.match import split_hot_keys_match
from starmart.operators.sessionize import gap_sessions
from starmart.plans import audit, ml, quality, reports
from starmart.plans.store import TableStore
from starmart.sources import tables
from starmart.sources.json_records import JsonField, parse_json_records

FIELDS = [JsonField("n", "$['n']", "int"), JsonField("s", "$['s']", "string")]


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def log_of(spark, sf0001, rows):
    schema = tables.listen_events(spark, sf0001).schema
    usual = {"source_file": "log_data/a.json", "auth": "Logged In", "item_in_session": 0,
             "level": "free", "method": "PUT", "page": "Home", "session_id": 1, "status": 200}
    return spark.createDataFrame([tuple((usual | r).get(c) for c in schema.names) for r in rows],
                                 schema)


@pytest.mark.parametrize("text, reason", [
    ('{"n": 1}', None), ('{"n": 1}]', "not_json"), ('{"n": 1}] x', "not_json"),
    ('{"n": 1} x', "not_json"), ('{"s": "a\tb"}', "not_json"), ("{'n': 1}", "not_json"),
    ('{"n": 1, "n": 2}', "repeated_key"), ('{"n": 7.5}', "bad_value")])
def test_what_is_one_json_object(spark, text, reason):
    row = parse_json_records(spark.createDataFrame([(text,)], "t string"), "t", FIELDS).first()
    assert row["reason"] == reason


@pytest.mark.parametrize("number", ["7", "7.0", '"7.0"', '"7"', "0.7e1", '"7e0"'])
def test_whole_numbers_load_in_any_notation(spark, number):
    text = spark.createDataFrame([('{"n": %s}' % number,)], "t string")
    assert parse_json_records(text, "t", FIELDS).first()["n"] == 7


@pytest.mark.parametrize("number", ["1.00000000001", '"1.00000000000000000001"', "-0.5", "1.5e0"])
def test_fractions_are_no_whole_numbers(spark, number):
    text = spark.createDataFrame([('{"n": %s}' % number,)], "t string")
    row = parse_json_records(text, "t", FIELDS).first()
    assert (row["n"], row["reason"], row["column_name"]) == (None, "bad_value", "n")


LONG_TEXT = 'no. 1.50, "2.50" \\ ' * 20_000


@pytest.mark.parametrize("written, read", [
    ("-90.50", "-90.50"), ("11.3", "11.3"), ("11.30", "11.30"), ("1.5E3", "1.5E3"),
    ("12345678901234567890.1234567890", "12345678901234567890.1234567890"), ("null", None),
    ("true", "true"), ("[1.5, {\"a\": 2}]", '[1.5,{"a":2}]'), (json.dumps("[1.50]"), "[1.50]"),
    (json.dumps(LONG_TEXT), LONG_TEXT), (json.dumps('"s": 1.50, -2'), '"s": 1.50, -2')])
def test_text_columns_keep_numbers_as_written(spark, written, read):
    text = spark.createDataFrame([('{"x": {"s": 3.10}, "s" : %s, "n":-7}' % written,)], "t string")
    row = parse_json_records(text, "t", FIELDS).first()
    assert (row["s"], row["n"], row["reason"]) == (read, -7, None)


def test_a_filter_does_not_parse_again(spark):
    text = spark.createDataFrame([('{"n": 1}',)], "t string")
    parsed = parse_json_records(text, "t", FIELDS)
    plans = [df._jdf.queryExecution().optimizedPlan().toString()
             for df in (parsed, parsed.where(F.col("reason").isNull()))]
    assert plans[0].count("regexp_replace") == plans[1].count("regexp_replace") == 1


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    apart = spark.createDataFrame([(500, 501), (900, 900), (None, 3)], "src long, dst long")
    found = dict(connected_components(chain.union(apart)).collect())
    assert found == {**{i: 0 for i in range(301)}, 500: 500, 501: 500, 900: 900}


def test_unfinished_ranks_are_an_error(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0)], "src string, dst string, w double")
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "node string")
    with pytest.raises(RuntimeError):
        pagerank(edges, nodes, max_iter=2)


def test_replacing_a_day_keeps_other_and_undated_rows(spark, scratch):
    store = TableStore(spark, scratch)
    fields = schemas.SONGPLAYS_BY_DAY
    day = lambda d, user: tuple(
        {"start_date": d, "user_id": user}.get(name) for name in fields.names)
    first, second = dt.date(2026, 11, 1), dt.date(2026, 11, 2)
    rows = [day(first, 1), day(second, 2), day(None, 3)]
    store.write("plays", spark.createDataFrame(rows, fields), "a", mode="overwrite",
                partition_by=("start_date",))
    store.write("plays", spark.createDataFrame([day(first, 9)], fields), "b", mode="replace",
                partition_by=("start_date",), replaces=(str(first),))
    kept = store.read("plays", fields).select("start_date", "user_id").collect()
    assert {tuple(r) for r in kept} == {(first, 9), (second, 2), (None, 3)}


def test_tied_level_changes_are_all_kept(spark, sf0001):
    log = log_of(spark, sf0001, [{"user_id": "5", "ts": 1000, "level": "free"},
                                 {"user_id": "5", "ts": 2000, "level": "paid"},
                                 {"user_id": "5", "ts": 2000, "level": "free"}])
    rows = reports.users_level_history_rows(log).orderBy("valid_from").collect()
    assert [(r["level"], r["valid_to"] is None) for r in rows] == [("free", False), ("paid", True)]


def test_durations_ignore_clock_changes(spark, sf0001, new_york):
    # 2026-11-01 05:50 and 06:10 UTC, around the end of summer time; 2027-03-14 around its start.
    for day, (a, b) in {dt.datetime(2026, 11, 1): (350, 370), dt.datetime(2027, 3, 14): (110, 130)}.items():
        start = int((day - dt.datetime(1970, 1, 1)).total_seconds()) * 1000
        log = log_of(spark, sf0001, [{"user_id": "5", "ts": start + m * 60_000, "item_in_session": m}
                                     for m in (a, b)])
        assert reports.session_summary_rows(log).first()["duration_seconds"] == 1200
        times = spark.createDataFrame([(1, str(day + dt.timedelta(minutes=m)), True) for m in (a, b)],
                                      "user_id int, t string, is_play boolean").select(
            "user_id", F.col("t").cast("timestamp_ntz").alias("start_time"), "is_play")
        assert gap_sessions(times, 1800).count() == 1
    key = spark.sql("SELECT TIMESTAMP_NTZ '2027-03-14 02:30:00' t")
    assert key.select(audit.key_text(F.col("t"), "timestamp_ntz")).first()[0] == "2027-03-14 02:30:00"


def test_an_empty_log_has_a_profile_of_every_column(spark, sf0001):
    rows = quality.profile_columns_rows(log_of(spark, sf0001, [])).collect()
    assert len(rows) == 18 + 1 and {tuple(r)[1:] for r in rows} == {(0, 0, 0, 0)}


def test_copies_of_one_play_are_spread(spark):
    plays = spark.createDataFrame([("a", "s")] * 3000, "artist string, song string")
    catalog = spark.createDataFrame([("a", "s", 1)], "artist_name string, title string, n int")
    joined = split_hot_keys_match(plays, catalog, partitions=8)
    assert joined.columns == ["artist", "song", "n"] and joined.count() == 3000


def test_a_label_does_not_change_its_own_score(spark):
    rows = [(i, int(i % 5 == 0), float(i % 7), float(i % 5)) for i in range(200)]
    columns = "uid int, label int, a double, b double"
    scores = lambda r: {x["user_id"]: x["churn_probability"] for x in ml.churn_scores(
        spark.createDataFrame(r, columns)).collect()}
    flipped = [(3, 1, *rows[3][2:]) if r[0] == 3 else r for r in rows]
    assert scores(rows)[3] == pytest.approx(scores(flipped)[3], abs=1e-12)


def test_first_paid_event_after_a_free_one(spark, sf0001):
    hour = 3_600_000
    events = [  # user, time, level, page
        (1, 0, "free", "NextSong"), (1, 9, "paid", "Home"), (1, hour, "paid", "NextSong"),
        # Paid before ever free, and again in the free hour: only the later hour counts.
        (2, 5, "paid", "NextSong"), (2, hour, "paid", "NextSong"), (2, hour + 1, "free", "NextSong"),
        (2, 5 * hour, "free", "NextSong"), (2, 5 * hour + 2000, "paid", "NextSong"),
        # Never paid after free.
        (3, 0, "paid", "Home"), (3, hour, "free", "Home"), (4, 0, "paid", "Home"),
        # Both levels at one moment: neither comes after the other.
        (5, 7, "free", "Home"), (5, 7, "paid", "Home")]
    log = log_of(spark, sf0001, [{"user_id": str(u), "ts": t, "level": level, "page": page}
                                 for u, t, level, page in events])
    rows = {tuple(r) for r in reports.free_to_paid_upgrades_rows(log).collect()}
    assert rows == {(1, dt.datetime(1970, 1, 1), 1), (2, dt.datetime(1970, 1, 1, 5, 0, 2), 4)}
