"""Streaming jobs over arriving log files.

Every job reads a landing folder of Parquet files (raw log lines or typed log rows) with
Structured Streaming and writes each micro-batch through ``foreachBatch`` into a
:class:`~starmart.plans.store.TableStore`, keyed by the micro-batch id. The stream's checkpoint
records which files each micro-batch covered; the store records which batch ids were written.
After a stop, Spark replays the last unfinished micro-batch with the same files and the same
state, and the store either skips a batch that was already committed or replaces a
half-written one, so no file is lost or counted twice.

Copies of events are recognized with ``dropDuplicates`` state (kept by the state store; use
the RocksDB provider for large state). The jobs run with ``trigger(availableNow=True)``: each
start processes every file present, in bounded micro-batches, and stops; schedule it or switch
to a processing-time trigger to run continuously.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starmart import schemas
from starmart.functions.columns import (
    EVENT_COLUMNS,
    is_play,
    start_time,
    user_id_int,
    user_id_text,
)
from starmart.operators.dense_index import dense_index
from starmart.operators.match import catalog_pairs, match_catalog
from starmart.operators.sessionize import DEFAULT_GAP_SECONDS, gap_sessions
from starmart.plans import star
from starmart.plans.store import TableStore
from starmart.plans.warehouse import next_songplay_id
from starmart.sources.event_log import (
    event_fields,
    rejected_lines_from_parsed,
    staging_events_from_parsed,
)
from starmart.sources.json_records import parse_json_records


def read_landing(spark: SparkSession, landing: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of the Parquet files arriving in ``landing``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def start_stream(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
                 name: str, mode: str = "append") -> StreamingQuery:
    """Start a stream that hands each micro-batch to ``on_batch`` and stops after all present files."""
    return (stream.writeStream.queryName(name).outputMode(mode).foreachBatch(on_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def batch_id(epoch: int) -> str:
    """The name under which the store keeps what a micro-batch wrote."""
    return f"epoch-{epoch:012d}"


def load_event_lines_stream(spark: SparkSession, landing: str, paths: DataFrame,
                            store: TableStore, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Load arriving raw log lines into ``staging_events``, quarantining rejected lines in
    ``rejected_event_lines``; the final staging rows equal one batch load of all files."""
    fields = event_fields(paths)

    def on_batch(batch: DataFrame, epoch: int) -> None:
        parsed = parse_json_records(batch, "line", fields).persist()
        try:
            store.write("rejected_event_lines", rejected_lines_from_parsed(parsed),
                        batch_id(epoch))
            store.write("staging_events", staging_events_from_parsed(parsed), batch_id(epoch))
        finally:
            parsed.unpersist()

    lines = read_landing(spark, landing, schemas.EVENT_LINES, max_files_per_trigger)
    return start_stream(lines, on_batch, checkpoint, "load_event_lines")


def dedupe_events_stream(spark: SparkSession, landing: str, store: TableStore,
                         checkpoint: str, max_files_per_trigger: int | None = None
                         ) -> StreamingQuery:
    """Pass each event of the arriving log on once into ``events_unique``, however far apart
    its copies arrive (the first copy to arrive is kept, with its file)."""
    def on_batch(batch: DataFrame, epoch: int) -> None:
        store.write("events_unique", batch, batch_id(epoch))

    rows = read_landing(spark, landing, schemas.LISTEN_EVENTS, max_files_per_trigger)
    unique = rows.dropDuplicates(EVENT_COLUMNS)
    return start_stream(unique, on_batch, checkpoint, "dedupe_events")


def songplays_stream(spark: SparkSession, landing: str, catalog: DataFrame,
                     store: TableStore, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain ``songplays`` from the arriving log against a static catalog: each fact tuple is
    stored once, with an id assigned when it first arrives and never changed."""
    def on_batch(batch: DataFrame, epoch: int) -> None:
        bid = batch_id(epoch)
        if store.committed_rows("songplays", bid) is not None:
            return
        # Numbering reads its rows twice, to find their order and to place them. Kept, they are
        # matched and looked up among the stored tuples once.
        batch.persist()
        try:
            numbered = dense_index(batch, star.SONGPLAY_COLUMNS, "songplay_id",
                                   start=next_songplay_id(store))
            store.write("songplays", numbered, bid)
        finally:
            batch.unpersist()

    rows = read_landing(spark, landing, schemas.LISTEN_EVENTS, max_files_per_trigger)
    plays = star.staging_events_from_log(rows).where(is_play()).select(
        start_time("ts").alias("start_time"), "user_id", "level", "session_id", "location",
        "user_agent", "artist", "song")
    tuples = match_catalog(plays, catalog_pairs(catalog)).select(*star.SONGPLAY_COLUMNS)
    return start_stream(tuples.dropDuplicates(star.SONGPLAY_COLUMNS), on_batch, checkpoint,
                        "songplays")


_MINUTE_USERS = schemas.struct([("window_start", "timestamp_ntz"), ("uid", "string"),
                                 ("day", "date")])
_MINUTE_DELTAS = schemas.struct([("window_start", "timestamp_ntz"), ("d_plays", "bigint"),
                                 ("d_users", "bigint")])


def plays_per_minute_stream(spark: SparkSession, landing: str, store: TableStore,
                            checkpoint: str, max_files_per_trigger: int | None = None
                            ) -> StreamingQuery:
    """Count plays and listeners per one-minute window of event time, late rows included.

    Each micro-batch holds only events never seen before (``dropDuplicates`` state). It stores
    the (minute, user) pairs that are new and one row of increments per minute it touched;
    :func:`plays_per_minute` sums the increments.
    """
    def on_batch(batch: DataFrame, epoch: int) -> None:
        bid = batch_id(epoch)
        if store.committed_rows("minute_deltas", bid) is not None:
            return
        pairs = (batch.where(F.col("uid").isNotNull())
                 .select("window_start", "uid", F.to_date("window_start").alias("day"))
                 .distinct())
        # Stored pairs are clustered by day; reading only the days this batch touches lets
        # Parquet statistics skip the rest. The list holds one date per day the batch spans.
        days = [r[0] for r in pairs.select("day").distinct().collect()]
        seen = store.read("minute_users", _MINUTE_USERS, exclude=(bid,)).where(
            F.col("day").isin(days))
        new_pairs = pairs.join(seen, ["day", "window_start", "uid"], "left_anti")
        store.write("minute_users", new_pairs, bid, cluster_by=("day",))
        d_users = new_pairs.groupBy("window_start").agg(F.count(F.lit(1)).alias("d_users"))
        d_plays = batch.groupBy("window_start").agg(F.count(F.lit(1)).alias("d_plays"))
        deltas = d_plays.join(d_users, "window_start", "left").select(
            "window_start", "d_plays", F.coalesce("d_users", F.lit(0)).alias("d_users"))
        store.write("minute_deltas", deltas, bid)

    rows = read_landing(spark, landing, schemas.LISTEN_EVENTS, max_files_per_trigger)
    plays = rows.dropDuplicates(EVENT_COLUMNS).where(is_play() & F.col("ts").isNotNull())
    seconds = F.expr("ts div 1000")
    minute = F.timestamp_add("SECOND", seconds - seconds % 60,
                             F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))
    per_play = plays.select(minute.alias("window_start"), user_id_text("user_id").alias("uid"))
    return start_stream(per_play, on_batch, checkpoint, "plays_per_minute")


def plays_per_minute(store: TableStore) -> DataFrame:
    """The current per-minute result of :func:`plays_per_minute_stream`."""
    deltas = store.read("minute_deltas", _MINUTE_DELTAS)
    return deltas.groupBy("window_start").agg(F.sum("d_plays").alias("n_plays"),
                                              F.sum("d_users").alias("n_users"))


_SESSION_EVENTS = schemas.struct([("user_id", "int"), ("start_time", "timestamp_ntz"),
                                  ("is_play", "boolean")])


def session_events_stream(spark: SparkSession, landing: str, store: TableStore,
                          checkpoint: str, max_files_per_trigger: int | None = None
                          ) -> StreamingQuery:
    """Keep every distinct user event of the arriving log, however late, as
    ``session_events`` (user, second, play flag), clustered by user.

    Each micro-batch only appends its new events (copies are dropped by ``dropDuplicates``
    state), so its cost follows the batch, not the history; :func:`session_windows` groups the
    stored events into inactivity-gap windows when read.
    """
    def on_batch(batch: DataFrame, epoch: int) -> None:
        store.write("session_events", batch, batch_id(epoch), cluster_by=("user_id",))

    rows = read_landing(spark, landing, schemas.LISTEN_EVENTS, max_files_per_trigger)
    unique = rows.dropDuplicates(EVENT_COLUMNS).where(
        F.col("ts").isNotNull() & (F.col("user_id") != ""))
    events = unique.select(user_id_int("user_id").alias("user_id"),
                           start_time("ts").alias("start_time"),
                           is_play().alias("is_play"))
    return start_stream(events, on_batch, checkpoint, "session_events")


def session_windows(store: TableStore, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Inactivity-gap windows of every user over all events the stream has stored: a window
    opens at a user's first event and after every pause longer than ``gap_seconds``."""
    return gap_sessions(store.read("session_events", _SESSION_EVENTS), gap_seconds)
