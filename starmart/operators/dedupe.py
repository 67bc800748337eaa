"""Collapsing copies of log events.

The activity log repeats rows: exact repeats inside a file and re-deliveries of the same event in
a later file. Two rows that agree on every column except ``source_file`` are one event.

Grouping on all event columns hashes rows by their whole content, so the shuffle is spread evenly
however skewed users or songs are; the partial (map-side) aggregation collapses copies before
they cross the network, so even one event copied a huge number of times reaches its reducer as at
most one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import EVENT_COLUMNS


def distinct_events(events: DataFrame, *columns: str) -> DataFrame:
    """One row per event: the log without ``source_file``, copies removed (NULLs equal).

    With ``columns`` the rows hold only these. There is still one for each event: a 128-bit digest
    of all its columns tells it from others, so the shuffle carries no more than is asked for.

    A table written by :func:`events_with_copies` (it carries ``n_copies``) already holds one
    row per event and is passed through without another shuffle, so reports can run over the
    de-duplicated table that a schedule materializes once.
    """
    if "n_copies" in events.columns:
        return events.select(*(columns or EVENT_COLUMNS))
    if not columns:
        return events.select(*EVENT_COLUMNS).distinct()
    # A hash passes over NULLs, so each column also says whether it is one.
    values = [part for c in EVENT_COLUMNS for part in (F.col(c), F.col(c).isNull())]
    digest = [F.xxhash64(F.lit(seed), *values).alias(f"__digest{seed}") for seed in (1, 2)]
    return events.select(*columns, *digest).distinct().select(*columns)


def events_with_copies(events: DataFrame) -> DataFrame:
    """One row per event with all its columns, the smallest ``source_file`` of its copies (binary
    order) and ``n_copies``, the number of log rows holding it. ``sum(n_copies)`` equals the log's
    row count."""
    grouped = events.groupBy(*EVENT_COLUMNS).agg(
        F.min("source_file").alias("source_file"),
        F.count(F.lit(1)).alias("n_copies"),
    )
    return grouped.select("source_file", *EVENT_COLUMNS, "n_copies")


def redelivered(events: DataFrame) -> DataFrame:
    """Events present in two or more distinct log files, with the first and last file."""
    grouped = events.groupBy(*EVENT_COLUMNS).agg(
        F.count_distinct("source_file").alias("n_files"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("source_file").alias("first_file"),
        F.max("source_file").alias("last_file"),
    )
    return grouped.where(F.col("n_files") >= 2).select(
        "session_id", "item_in_session", "ts", "user_id", "page",
        "n_files", "n_rows", "first_file", "last_file")
