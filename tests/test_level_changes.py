"""Level changes from a stream, for several arrival orders and with a restart after every file."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.plans.store import TableStore
from starmart.session import new_output_dir
from starmart.streaming.levels import level_changes, level_changes_stream

HOUR = 3_600_000


def made_up_rows() -> list[tuple]:
    draw = random.Random(3)
    rows = [(str(draw.randrange(1, 4)), draw.randrange(40) * HOUR // 4, draw.randrange(2),
             draw.randrange(3), draw.choice(["free", "paid"])) for _ in range(120)]
    return [*rows, *rows[:20], ("", 5, 1, 1, "paid"), ("1", None, 1, 1, "paid"), ("9", 7, 1, 1, "free")]


def expected_changes(rows: list[tuple]) -> list[tuple]:
    kept = sorted({(int(u), *rest) for u, *rest in rows if u and rest[0] is not None})
    return sorted((*b[:4], a[4], b[4]) for a, b in zip(kept, kept[1:])
                  if a[0] == b[0] and a[4] != b[4])


def land(part: DataFrame, landing: str) -> None:
    part.select(*[F.col(f.name) if f.name in part.columns else F.lit(None).cast(f.dataType)
                  .alias(f.name) for f in schemas.LISTEN_EVENTS]).coalesce(1).write.mode(
                      "append").parquet(landing)


@pytest.mark.parametrize("seed", [1, 2])
def test_changes_do_not_depend_on_arrival(spark, seed):
    rows = made_up_rows()
    random.Random(seed).shuffle(rows)
    root = new_output_dir(spark, "levels")
    given = "user_id string, ts long, session_id long, item_in_session int, level string"
    emitted = []
    for i in range(0, len(rows), 36):
        land(spark.createDataFrame(rows[i:i + 36], given), f"{root}/landing")
        store = TableStore(spark, f"{root}/tables")
        level_changes_stream(spark, f"{root}/landing", store, f"{root}/checkpoint").awaitTermination()
        emitted.append(sorted(map(tuple, level_changes(store).collect())))
        assert emitted[-1] == expected_changes(rows[:i + 36])
    assert len(emitted[-1]) > 20


def test_rows_are_stored_once_and_no_state_is_kept_per_hour(spark):
    root = new_output_dir(spark, "levels")
    store = TableStore(spark, f"{root}/tables")
    for copies in (1, 3):
        land(spark.range(40).selectExpr(
            "cast(id % 4 as string) user_id", f"id * {HOUR} ts", "1L session_id", "1 item_in_session",
            "'free' level", f"explode(sequence(1, {copies})) copy"), f"{root}/landing")
        query = level_changes_stream(spark, f"{root}/landing", store, f"{root}/checkpoint")
        query.awaitTermination()
        assert not any(p["stateOperators"] for p in query.recentProgress)
    assert sum(c["n_rows"] for c in store.commits("level_rows")) == 40
