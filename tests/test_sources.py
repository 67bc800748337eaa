"""Raw JSON folders read back exactly; catalog tables reset empty with the declared layout."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starmart.operators.dedupe import events_with_copies
from starmart.plans import reports, star, warehouse
from starmart.sources import files, tables
from tests.conftest import norm_rows


def test_log_lines_round_trip_through_nested_folders(spark, odd, scratch):
    lines = pd.read_parquet(os.path.join(odd, "event_lines.parquet"))
    lines = lines.drop_duplicates(["file", "line_no"]).sort_values(["file", "line_no"])
    for name, group in lines.groupby("file"):
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in group["line"]))
    got = files.read_log_lines(spark, scratch).withColumn(
        "file", F.regexp_replace("file", f"^file:{scratch}/", ""))
    lines = lines.assign(position=lines.groupby("file").cumcount() + 1)
    expected = list(lines[["file", "position", "line"]].itertuples(index=False, name=None))
    assert norm_rows(got.collect()) == norm_rows(expected)


def test_song_files_round_trip(spark, odd, scratch):
    deliveries = pd.read_parquet(os.path.join(odd, "catalog_files.parquet"))
    latest = deliveries.sort_values("delivered_at").drop_duplicates("path", keep="last")
    for row in latest.itertuples(index=False):
        path = os.path.join(scratch, row.path)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(row.body)
        stamp = row.delivered_at.replace(tzinfo=dt.UTC).timestamp()
        os.utime(path, (stamp, stamp))
    got = files.read_song_files(spark, scratch).withColumn(
        "path", F.regexp_replace("path", f"^file:{scratch}/", ""))
    expected = [(r.path, r.body, r.delivered_at.to_pydatetime()) for r in latest.itertuples()]
    assert norm_rows(got.collect()) == norm_rows(expected)


def test_reset_creates_empty_bucketed_tables(spark, sf0001, scratch):
    names = warehouse.reset_star_tables(spark, "reset_test", scratch, buckets=4)
    assert all(spark.table(f"reset_test.{n}").count() == 0 for n in names)
    events, songs = star.staging_from_tables(spark, sf0001)
    warehouse.insert_rows(spark, "reset_test", "users", star.users_rows(events))
    assert spark.table("reset_test.users").count() == star.users_rows(events).count()
    detail = {r["col_name"]: r["data_type"] for r in
              spark.sql("DESCRIBE TABLE EXTENDED reset_test.songplays").collect()}
    assert detail.get("Num Buckets") == "4" and "user_id" in detail.get("Bucket Columns", "")
    warehouse.reset_star_tables(spark, "reset_test", scratch, buckets=4)
    assert spark.table("reset_test.users").count() == 0


def test_reports_accept_the_deduplicated_table(spark, sf0001):
    log = tables.listen_events(spark, sf0001)
    deduped = events_with_copies(log)
    a = reports.top_songs_rows(log).collect()
    b = reports.top_songs_rows(deduped).collect()
    assert a == b


def test_command_line_run_and_reset(spark, sf0001, scratch, capsys):
    from starmart import cli
    from starmart.plans.store import TableStore
    assert cli.main(["etl", "--source", sf0001, "--warehouse", scratch, "--run-id", "r1"]) == 0
    first = dict(line.split("\t") for line in capsys.readouterr().out.splitlines())
    assert int(first["songplays"]) > 0
    assert cli.main(["reset", "--warehouse", scratch]) == 0
    capsys.readouterr()
    assert TableStore(spark, scratch).count("songplays") == 0
    cli.main(["etl", "--source", sf0001, "--warehouse", scratch, "--run-id", "r2"])
    again = dict(line.split("\t") for line in capsys.readouterr().out.splitlines())
    assert again == first


def test_command_line_report(spark, sf0001, scratch, capsys):
    from starmart import cli
    out = os.path.join(scratch, "top")
    assert cli.main(["report", "--name", "top_songs", "--source", sf0001, "--out", out]) == 0
    name, n = capsys.readouterr().out.strip().split("\t")
    assert name == "top_songs" and int(n) == spark.read.parquet(out).count() > 0


def test_replacing_writes_keep_earlier_files(spark, scratch):
    from starmart.plans.store import TableStore
    store = TableStore(spark, scratch)
    first = spark.range(5).select(F.col("id").cast("long").alias("x"))
    second = spark.range(2).select(F.col("id").cast("long").alias("x"))
    store.write("t", first, "one", mode="overwrite")
    store.write("t", second, "two", mode="overwrite")
    assert store.read("t", first.schema).count() == 2 and store.count("t") == 2
    old = store.read_batch("t", "one", first.schema)
    assert old.count() == 5  # the replaced batch is hidden, not removed


def test_command_line_report_refuses_existing_output(spark, sf0001, scratch):
    from starmart import cli
    out = os.path.join(scratch, "report")
    cli.main(["report", "--name", "page_counts", "--source", sf0001, "--out", out])
    with pytest.raises(Exception):
        cli.main(["report", "--name", "page_counts", "--source", sf0001, "--out", out])
    assert spark.read.parquet(out).count() > 0
