"""Inactivity-gap sessions: a user's events grouped into windows separated by long pauses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import hour_bucket, wall_seconds
from starmart.operators.sequence import fill_forward, with_neighbor

# Pause after which a user's next event opens a new window.
DEFAULT_GAP_SECONDS = 30 * 60


def gap_sessions(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS,
                 user: str = "user_id", time: str = "start_time",
                 play_flag: str = "is_play") -> DataFrame:
    """Windows of each user's events: a window opens at the user's first event and wherever
    more than ``gap_seconds`` passed since the previous event.

    ``events`` holds one row per event with ``user``, ``time`` (a timestamp) and ``play_flag``
    (boolean). Returns ``user, window_start, window_end`` (first and last event time),
    ``n_events`` and ``n_plays``. The scans are bucketed by hour, so a very active user is spread
    over one task per hour of activity rather than one task in all.
    """
    hour = hour_bucket(time)
    # One row per (user, second): events in the same second always share a window, and the
    # scans below need a strict order.
    per_second = events.groupBy(user, time).agg(
        F.count(F.lit(1)).alias("__n_events"),
        F.count(F.when(F.col(play_flag), 1)).alias("__n_plays"))
    prev = with_neighbor(per_second, [user], [time], [time], bucket=hour,
                         direction="previous", prefix="prev_")
    pause = wall_seconds(time) - wall_seconds(f"prev_{time}")
    opens = ~F.col("prev_exists") | (pause > gap_seconds)
    marked = prev.withColumn("__open", F.when(opens, F.col(time)))
    filled = fill_forward(marked, [user], [time], "__open", bucket=hour, out="window_start")
    return filled.groupBy(user, "window_start").agg(
        F.max(time).alias("window_end"),
        F.sum("__n_events").alias("n_events"),
        F.sum("__n_plays").alias("n_plays"))
