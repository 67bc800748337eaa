"""Building-block operators against pandas brute force on generated rows with NULLs and ties."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starmart.functions.columns import EVENT_COLUMNS
from starmart.operators.dedupe import distinct_events
from starmart.operators.dense_index import dense_index
from starmart.operators.sequence import fill_forward, with_neighbor
from starmart.operators.sessionize import gap_sessions
from tests.conftest import norm_rows


def _rows(seed: int, n: int = 300):
    rng = random.Random(seed)
    base = dt.datetime(2026, 12, 30, 22, 0, 0)
    out = []
    for i in range(n):
        user = rng.choice([1, 2, 3, None]) if i % 17 else 1  # user 1 is hot
        t = base + dt.timedelta(seconds=rng.randrange(0, 3 * 86400))
        value = rng.choice([None, "a", "b", "c"])
        out.append((i, user, t, value))
    return out


SCHEMA = "id int, user int, t timestamp_ntz, value string"


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_dense_index_equals_global_row_number(spark, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = dense_index(df, ["user", "t", "id"], "n", start=5, num_partitions=7).collect()
    pdf = pd.DataFrame(rows, columns=["id", "user", "t", "value"])
    pdf = pdf.assign(user_key=pdf["user"].fillna(-1)).sort_values(["user_key", "t", "id"])
    expected = {row_id: 5 + k for k, row_id in enumerate(pdf["id"])}
    assert {r["id"]: r["n"] for r in got} == expected


@pytest.mark.parametrize("seed", [4, 5])
@pytest.mark.parametrize("direction", ["next", "previous"])
def test_neighbor_equals_plain_window(spark, seed, direction):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = with_neighbor(df, ["user"], ["t", "id"], ["value", "id"], bucket=F.to_date("t"),
                        direction=direction, prefix="o_").select("id", "o_id", "o_exists")
    pdf = pd.DataFrame(rows, columns=["id", "user", "t", "value"])
    pdf = pdf.assign(user_key=pdf["user"].fillna(-1)).sort_values(["user_key", "t", "id"])
    shift = -1 if direction == "next" else 1
    pdf["o_id"] = pdf.groupby("user_key")["id"].shift(shift)
    expected = [(i, None if pd.isna(o) else int(o), not pd.isna(o))
                for i, o in zip(pdf["id"], pdf["o_id"])]
    assert norm_rows(got.collect()) == norm_rows(expected)


@pytest.mark.parametrize("seed", [6, 7])
def test_fill_forward_equals_pandas_ffill(spark, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = fill_forward(df, ["user"], ["t", "id"], "value", bucket=F.to_date("t"), out="filled")
    pdf = pd.DataFrame(rows, columns=["id", "user", "t", "value"])
    pdf = pdf.assign(user_key=pdf["user"].fillna(-1)).sort_values(["user_key", "t", "id"])
    pdf["filled"] = pdf.groupby("user_key")["value"].ffill()
    expected = [(i, None if pd.isna(v) else v) for i, v in zip(pdf["id"], pdf["filled"])]
    assert norm_rows(got.select("id", "filled").collect()) == norm_rows(expected)


def test_gap_sessions_split_on_long_pauses(spark):
    base = dt.datetime(2026, 12, 31, 23, 50, 0)
    # Made-up events for the test: pauses of 10, 30 (not more than the gap), 31 and 5 minutes,
    # crossing midnight; a second user with one event.
    minutes = [0, 10, 40, 71, 76]
    rows = [(1, base + dt.timedelta(minutes=m), m != 40) for m in minutes]
    rows.append((2, base, True))
    rows.append((1, base + dt.timedelta(minutes=10), False))
    df = spark.createDataFrame(rows, "user_id int, start_time timestamp_ntz, is_play boolean")
    got = norm_rows(gap_sessions(df, 30 * 60).collect())
    expected = norm_rows([
        (1, base, base + dt.timedelta(minutes=40), 4, 2),
        (1, base + dt.timedelta(minutes=71), base + dt.timedelta(minutes=76), 2, 2),
        (2, base, base, 1, 1),
    ])
    assert got == expected


def test_events_are_told_apart_by_columns_that_are_not_asked_for(spark):
    event = dict.fromkeys(EVENT_COLUMNS, "x")
    # A value moved to the next column, beside a NULL, is another event.
    rows = [event, event, event | {"level": "y"}, event | {"auth": None, "first_name": "z"},
            event | {"auth": "z", "first_name": None}]
    log = spark.createDataFrame([tuple(r[c] for c in EVENT_COLUMNS) for r in rows],
                                ", ".join(f"{c} string" for c in EVENT_COLUMNS))
    events = distinct_events(log, "artist", "song")
    assert [tuple(r) for r in events.collect()] == [("x", "x")] * 4
    shuffled = next(line for line in events._jdf.queryExecution().toString().splitlines()
                    if "Exchange hashpartitioning" in line)
    assert "artist" in shuffled and "location" not in shuffled
