"""Warehouse jobs: staging loads, star inserts, whole runs, stored layout and table upkeep.

Tables live in a :class:`~starmart.plans.store.TableStore`: each write is an all-or-nothing
batch, and runs append, as the warehouse this engine replaces did (a second run on the same input
leaves two copies of every row; new fact ids continue after the stored maximum). A run is
identified by ``run_id``; starting a stopped run again with the same id skips the writes it
already committed and redoes the others, so the end state equals one uninterrupted run.

The ``(spark, source_dir)`` entry points run a job against a fresh store below the session's
shared checkpoint folder and return what it stored.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.columns import EVENT_COLUMNS, event_date, file_date
from starmart.operators.dedupe import events_with_copies, redelivered
from starmart.operators.dense_index import dense_index
from starmart.operators.layout import spread_over_buckets
from starmart.plans import star
from starmart.plans.store import TableStore
from starmart.session import new_output_dir, stored
from starmart.sources import catalog_files as catalog_src
from starmart.sources import event_log, tables
from starmart.sources import files as raw_files

log = logging.getLogger(__name__)

STAR_TABLES = ["songplays", "users", "songs", "artists", "time"]


class InvalidInputError(ValueError):
    """Raised when a load meets rejected input and was asked to fail on it."""


def _counts(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


# -- staging loads -----------------------------------------------------------------------------

def load_event_lines(store: TableStore, lines: DataFrame, paths: DataFrame, batch_id: str,
                     on_invalid: str = "quarantine") -> int:
    """Append the accepted lines to ``staging_events`` and the rejected ones, with reasons, to
    ``rejected_event_lines``. Returns the rows appended to staging.

    ``on_invalid="fail"`` raises :class:`InvalidInputError` before writing anything when any
    line is rejected (the strict behaviour of a bulk load); the default quarantines them and
    logs their number.
    """
    parsed = event_log.parse_event_lines(lines, paths).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected = event_log.rejected_lines_from_parsed(parsed)
        if on_invalid == "fail":
            n_bad = rejected.count()
            if n_bad:
                raise InvalidInputError(f"{n_bad} log lines do not load")
        n_bad = store.write("rejected_event_lines", rejected, batch_id)
        if n_bad:
            log.warning("%d log lines rejected; see table rejected_event_lines", n_bad)
        return store.write("staging_events", event_log.staging_events_from_parsed(parsed),
                           batch_id)
    finally:
        parsed.unpersist()


def load_song_files(store: TableStore, files: DataFrame, batch_id: str,
                    on_invalid: str = "quarantine") -> int:
    """Append the accepted catalog bodies to ``staging_songs`` and the rejected deliveries to
    ``rejected_catalog_files``. Returns the rows appended to staging."""
    parsed = catalog_src.parse_catalog_files(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected = catalog_src.rejected_files_from_parsed(parsed)
        if on_invalid == "fail":
            n_bad = rejected.count()
            if n_bad:
                raise InvalidInputError(f"{n_bad} catalog files do not load")
        n_bad = store.write("rejected_catalog_files", rejected, batch_id)
        if n_bad:
            log.warning("%d catalog files rejected; see table rejected_catalog_files", n_bad)
        return store.write("staging_songs", catalog_src.staging_songs_from_parsed(parsed),
                           batch_id)
    finally:
        parsed.unpersist()


def load_staging_into(store: TableStore, spark: SparkSession, source_dir: str,
                      batch_id: str) -> list[tuple[str, int]]:
    """Events first, then songs; returns the rows each appended."""
    n_events = load_event_lines(store, tables.event_lines(spark, source_dir),
                                tables.event_paths(spark, source_dir), batch_id)
    n_songs = load_song_files(store, tables.catalog_files(spark, source_dir), batch_id)
    return [("staging_events", n_events), ("staging_songs", n_songs)]


# -- star inserts ------------------------------------------------------------------------------

def next_songplay_id(store: TableStore, table: str = "songplays") -> int:
    """One past the largest stored songplay id of ``table`` (0 for an empty table)."""
    schema = schemas.SONGPLAYS_BY_DAY if table == "songplays_by_day" else schemas.SONGPLAYS
    top = store.read(table, schema).agg(F.max("songplay_id")).first()[0]
    return 0 if top is None else int(top) + 1


def populate_star_into(store: TableStore, staging_events: DataFrame, staging_songs: DataFrame,
                       batch_id: str,
                       after_write: Callable[[str], None] | None = None
                       ) -> list[tuple[str, int]]:
    """Append songplays, users, songs, artists and time built from staging, in that order.

    Nothing is checked against stored rows, so a second run appends a second copy; fact ids
    continue after the stored maximum. ``after_write`` is called with each table name once its
    write is committed (progress reporting).
    """
    builders = {
        "songplays": lambda: star.songplays_rows(staging_events, staging_songs,
                                                 first_id=next_songplay_id(store)),
        "users": lambda: star.users_rows(staging_events),
        "songs": lambda: star.songs_rows(staging_songs),
        "artists": lambda: star.artists_rows(staging_songs),
        "time": lambda: star.time_rows(staging_events),
    }
    out = []
    for table in STAR_TABLES:
        done = store.committed_rows(table, batch_id)
        n = done if done is not None else store.write(table, builders[table](), batch_id)
        out.append((table, n))
        if after_write:
            after_write(table)
    return out


def run_etl_into(store: TableStore, spark: SparkSession, source_dir: str, run_id: str,
                 after_write: Callable[[str], None] | None = None) -> list[tuple[str, int]]:
    """:func:`run_etl_rows` over the stored raw lines and song files of ``source_dir``."""
    return run_etl_rows(store, tables.event_lines(spark, source_dir),
                        tables.event_paths(spark, source_dir),
                        tables.catalog_files(spark, source_dir), run_id, after_write)


def run_etl_from_folders(store: TableStore, spark: SparkSession, log_prefix: str,
                         song_prefix: str, path_list: str, run_id: str
                         ) -> list[tuple[str, int, int | None, int | None]]:
    """:func:`run_etl_rows` over all JSON files below ``log_prefix`` and ``song_prefix``, at any
    depth; ``path_list`` is the file that lists the JSON path of each staging column. Returns
    for each table its rows and, for staging tables, the files read and the lines or files that
    this run rejected."""
    counts = run_etl_rows(store, raw_files.read_log_lines(spark, log_prefix),
                          raw_files.read_path_list(spark, path_list),
                          raw_files.read_song_files(spark, song_prefix), run_id)
    loads = {"staging_events": (log_prefix, "rejected_event_lines"),
             "staging_songs": (song_prefix, "rejected_catalog_files")}
    out = []
    for table, n_rows in counts:
        prefix, rejected = loads.get(table, (None, None))
        out.append((table, n_rows, raw_files.count_files(spark, prefix) if prefix else None,
                    store.committed_rows(rejected, run_id) if rejected else None))
    return out


def run_etl_rows(store: TableStore, lines: DataFrame, paths: DataFrame, song_files: DataFrame,
                 run_id: str, after_write: Callable[[str], None] | None = None
                 ) -> list[tuple[str, int]]:
    """A whole run: load both staging tables, then fill the five star tables from the staging
    rows this run loaded. Re-running with the same ``run_id`` resumes a stopped run. Returns the
    rows stored in each table after the run."""
    batch = run_id
    notify = after_write or (lambda table: None)
    # Each load writes its quarantine table before its staging table, so a committed staging
    # batch means the whole load is done.
    if store.committed_rows("staging_events", batch) is None:
        load_event_lines(store, lines, paths, batch)
    notify("staging_events")
    if store.committed_rows("staging_songs", batch) is None:
        load_song_files(store, song_files, batch)
    notify("staging_songs")
    events = store.read_batch("staging_events", batch, schemas.STAGING_EVENTS)
    songs = store.read_batch("staging_songs", batch, schemas.STAGING_SONGS)
    populate_star_into(store, events, songs, batch, after_write)
    names = ["staging_events", "staging_songs", *STAR_TABLES]
    return [(t, store.count(t)) for t in names]


# -- entry points ------------------------------------------------------------------------------

def _fresh_store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_output_dir(spark, label))


def load_staging_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the raw log lines of ``source_dir`` into a fresh ``staging_events`` table
    (rejected lines quarantined) and return the stored rows."""
    store = _fresh_store(spark, "staging-events")
    load_event_lines(store, tables.event_lines(spark, source_dir),
                     tables.event_paths(spark, source_dir), uuid.uuid4().hex)
    return store.read("staging_events", schemas.STAGING_EVENTS)


def load_staging_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the catalog deliveries of ``source_dir`` into a fresh ``staging_songs`` table
    (rejected deliveries quarantined) and return the stored rows."""
    store = _fresh_store(spark, "staging-songs")
    load_song_files(store, tables.catalog_files(spark, source_dir), uuid.uuid4().hex)
    return store.read("staging_songs", schemas.STAGING_SONGS)


def quarantine_catalog_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the catalog deliveries of ``source_dir`` and return the quarantine table of
    rejected deliveries with their reasons."""
    store = _fresh_store(spark, "catalog-quarantine")
    load_song_files(store, tables.catalog_files(spark, source_dir), uuid.uuid4().hex)
    return store.read("rejected_catalog_files", schemas.REJECTED_FILES)


def load_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the raw lines, then the song files, of ``source_dir`` to fresh staging tables;
    returns the rows each load appended."""
    store = _fresh_store(spark, "staging")
    return _counts(spark, load_staging_into(store, spark, source_dir, uuid.uuid4().hex))


def populate_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the five star tables built from the stored log and catalog of ``source_dir``
    (typed as staging tables) to a fresh store; returns the rows each table gained."""
    store = _fresh_store(spark, "star")
    events, songs = star.staging_from_tables(spark, source_dir)
    return _counts(spark, populate_star_into(store, events, songs, uuid.uuid4().hex))


def run_etl(spark: SparkSession, source_dir: str) -> DataFrame:
    """A whole run from the raw lines and song files of ``source_dir`` into fresh tables;
    returns the rows stored in each of the seven tables."""
    store = _fresh_store(spark, "etl")
    return _counts(spark, run_etl_into(store, spark, source_dir, uuid.uuid4().hex))


# -- stored layout -----------------------------------------------------------------------------

def store_star_layout_into(spark: SparkSession, database: str, location: str,
                           staging_events: DataFrame, staging_songs: DataFrame,
                           buckets: int | None = None) -> list[tuple[str, int]]:
    """Store the five star tables in catalog database ``database`` (at ``location``).

    The tables are first created empty at fresh folders with their declared layout
    (:func:`reset_star_tables`), then filled: ``songplays`` and ``users`` are bucketed by
    ``user_id`` into the same number of buckets and sorted by their keys inside each bucket, so
    joining them on ``user_id`` reads matching buckets without a shuffle; ``songs``, ``artists``
    and ``time`` are range-partitioned and sorted by their keys, so Parquet statistics let key
    lookups skip row groups.
    """
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    reset_star_tables(spark, database, location, n)
    built = {
        "songplays": star.songplays_rows(staging_events, staging_songs),
        "users": star.users_rows(staging_events),
        "songs": star.songs_rows(staging_songs),
        "artists": star.artists_rows(staging_songs),
        "time": star.time_rows(staging_events),
    }
    for table in ("songplays", "users"):
        insert_rows(spark, database, table, spread_over_buckets(built[table], "user_id", n))
    for table in ("songs", "artists", "time"):
        key = schemas.PRIMARY_KEYS[table]
        ordered = (built[table].repartitionByRange(n, F.col(key).asc_nulls_first())
                   .sortWithinPartitions(key))
        insert_rows(spark, database, table, ordered)
    return [(t, spark.table(f"`{database}`.`{t}`").count()) for t in STAR_TABLES]


def store_star_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the star tables of ``source_dir`` with the declared layout in a new catalog
    database and return the stored row counts."""
    location = new_output_dir(spark, "star-layout")
    database = f"starmart_{uuid.uuid4().hex[:12]}"
    events, songs = star.staging_from_tables(spark, source_dir)
    return _counts(spark, store_star_layout_into(spark, database, location, events, songs))


# -- catalog tables ----------------------------------------------------------------------------

def _ddl_columns(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def reset_star_tables(spark: SparkSession, database: str, location: str,
                      buckets: int | None = None) -> list[str]:
    """Drop the seven warehouse tables of ``database`` if they exist and create them empty.

    Tables are external, each at a fresh folder below ``location``: dropping one removes only its
    catalog entry, never files, and the new empty table cannot see old files. ``songplays`` and
    ``users`` are declared bucketed by ``user_id`` into ``buckets`` buckets and sorted by their
    keys, matching :func:`store_star_layout_into`. Returns the table names.
    """
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    layout = {
        "songplays": f"CLUSTERED BY (user_id) SORTED BY (songplay_id) INTO {n} BUCKETS",
        "users": f"CLUSTERED BY (user_id) SORTED BY (user_id) INTO {n} BUCKETS",
    }
    names = ["staging_events", "staging_songs", *STAR_TABLES]
    version = uuid.uuid4().hex[:12]
    for name in names:
        if spark.catalog.tableExists(f"{database}.{name}"):
            kind = spark.catalog.getTable(f"{database}.{name}").tableType
            if kind != "EXTERNAL":
                # Dropping a managed table deletes its files; only tables created here (external,
                # each at its own folder) are dropped, which removes catalog entries only.
                raise ValueError(f"{database}.{name} is a {kind.lower()} table; not dropping it")
            spark.sql(f"DROP TABLE `{database}`.`{name}`")
        spark.sql(
            f"CREATE TABLE `{database}`.`{name}` ({_ddl_columns(schemas.TABLES[name])}) "
            f"USING parquet {layout.get(name, '')} "
            f"LOCATION '{location.rstrip('/')}/{name}-{version}'")
    return names


def create_missing_tables(store: TableStore) -> list[tuple[str, bool, int, int]]:
    """Create each of the seven warehouse tables that ``store`` lacks, empty; existing tables
    are left alone. Returns for each table whether it was created, its columns and its rows."""
    out = []
    for name in ["staging_events", "staging_songs", *STAR_TABLES]:
        missing = not store.commits(name)
        if missing:
            empty = store.spark.createDataFrame([], schemas.TABLES[name])
            store.write(name, empty, f"create-{uuid.uuid4().hex[:12]}")
        out.append((name, missing, len(schemas.TABLES[name]), store.count(name)))
    return out


def reset_store(store: TableStore) -> list[str]:
    """Empty every warehouse table of ``store`` by committing an empty replacing batch for each;
    nothing is deleted. Returns the table names."""
    batch = f"reset-{uuid.uuid4().hex[:12]}"
    for name, schema in schemas.TABLES.items():
        store.write(name, store.spark.createDataFrame([], schema), batch, mode="overwrite")
    return list(schemas.TABLES)


def insert_rows(spark: SparkSession, database: str, table: str, rows: DataFrame) -> None:
    """Append ``rows`` to a catalog table, matching columns by name and declared order."""
    target = spark.table(f"`{database}`.`{table}`")
    rows.select(*target.columns).write.insertInto(f"`{database}`.`{table}`")


# -- incremental upkeep of the fact ------------------------------------------------------------

def append_new_songplays(store: TableStore, staging_events: DataFrame,
                         staging_songs: DataFrame, batch_id: str) -> int:
    """Append the fact tuples of ``staging_events`` not already stored (NULLs equal), numbered
    after the stored maximum in fact order. Appending the same rows again adds nothing."""
    return append_new_tuples(store, star.songplay_tuples(staging_events, staging_songs), batch_id)


def append_new_tuples(store: TableStore, tuples: DataFrame, batch_id: str) -> int:
    """Append those of the distinct fact ``tuples`` that are not stored yet."""
    fresh = tuples.checkpoint()
    # Only stored rows inside the new tuples' time span can equal one of them; the stored fact
    # is written in start_time order, so Parquet statistics skip the rest.
    lo, hi, has_null = fresh.agg(F.min("start_time"), F.max("start_time"),
                                 F.max(F.col("start_time").isNull())).first()
    stored = store.read("songplays", schemas.SONGPLAYS)
    in_span = F.col("start_time").isNull() if has_null else F.lit(False)
    if lo is not None:
        bounds = [F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") for t in (lo, hi)]
        in_span = in_span | F.col("start_time").between(*bounds)
    stored = stored.where(in_span)
    cond = [fresh[c].eqNullSafe(stored[c]) for c in star.SONGPLAY_COLUMNS]
    new = fresh.join(stored, cond, "left_anti")
    numbered = dense_index(new, star.SONGPLAY_COLUMNS, "songplay_id",
                           start=next_songplay_id(store))
    return store.write("songplays", numbered, batch_id)


# File-name date up to which log files count as already loaded.
DEFAULT_CUTOFF = "2026-12-31"


def incremental_songplays_append(spark: SparkSession, source_dir: str,
                                 cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Build the fact from log files dated on or before ``cutoff``, then append the rows of the
    later files (late rows go with their file); returns the whole table."""
    store = _fresh_store(spark, "songplays-incremental")
    log_rows = tables.listen_events(spark, source_dir)
    songs = tables.song_catalog(spark, source_dir)
    is_old = file_date("source_file") <= F.lit(cutoff).cast("date")
    old = star.staging_events_from_log(log_rows.where(is_old))
    new = star.staging_events_from_log(log_rows.where(~F.coalesce(is_old, F.lit(False))))
    store.write("songplays", star.songplays_rows(old, songs), "initial")
    append_new_songplays(store, new, songs, f"after-{cutoff}")
    return store.read("songplays", schemas.SONGPLAYS)


def replace_day_into(store: TableStore, tuples: DataFrame, day: str, batch_id: str) -> int:
    """Replace the ``day`` partition of the day-partitioned fact ``songplays_by_day`` with the
    fact tuples of that day, numbered after the largest stored id; other days are untouched and
    no file is removed (the replaced rows are hidden by the commit). Returns the rows stored."""
    rows = tuples.where(F.to_date("start_time") == F.lit(day).cast("date"))
    numbered = dense_index(rows, star.SONGPLAY_COLUMNS, "songplay_id",
                           start=next_songplay_id(store, "songplays_by_day"))
    dated = numbered.withColumn("start_date", F.to_date("start_time"))
    return store.write("songplays_by_day", dated, batch_id, mode="replace",
                       partition_by=("start_date",), replaces=(day,))


# Day rebuilt by default.
DEFAULT_REPLACE_DAY = "2027-01-01"


def replace_songplays_day(spark: SparkSession, source_dir: str,
                          day: str = DEFAULT_REPLACE_DAY) -> DataFrame:
    """Store the fact partitioned by day, then rebuild ``day`` in place twice (a rerun
    replaces rather than duplicates); returns the stored rows of that day."""
    store = _fresh_store(spark, "songplays-by-day")
    events, songs = star.staging_from_tables(spark, source_dir)
    facts = star.songplays_rows(events, songs).withColumn("start_date", F.to_date("start_time"))
    store.write("songplays_by_day", facts, "initial", mode="overwrite",
                partition_by=("start_date",))
    tuples = star.songplay_tuples(events, songs)
    replace_day_into(store, tuples, day, "replace-1")
    replace_day_into(store, tuples, day, "replace-2")
    stored = store.read("songplays_by_day", schemas.SONGPLAYS_BY_DAY)
    return stored.where(F.col("start_date") == F.lit(day).cast("date")).select(
        *schemas.SONGPLAYS.fieldNames())


# -- catalog upsert ----------------------------------------------------------------------------

def merge_song_updates(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge deliveries into the songs table.

    ``current`` holds songs rows with ``delivered_at`` (NULL for rows of the original catalog);
    ``updates`` holds songs rows with their ``delivered_at``. For every song id, only the rows of
    its latest delivery time survive (all distinct rows tied there), so applying deliveries again,
    or out of order, gives the same table and an older delivery never wins.
    """
    both = current.unionByName(updates).distinct()
    latest = both.groupBy("song_id").agg(F.max("delivered_at").alias("latest"))
    joined = both.join(latest, "song_id")
    keep = F.col("delivered_at").eqNullSafe(F.col("latest"))
    return joined.where(keep).drop("latest")


def song_updates(files: DataFrame) -> DataFrame:
    """Loadable deliveries with a song id, as songs rows with their delivery time."""
    parsed = catalog_src.parse_catalog_files(files)
    ok = parsed.where(F.col("reason").isNull() & F.col("song_id").isNotNull())
    return ok.select("song_id", "title", "artist_id", "year", "duration", "delivered_at")


def upsert_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the songs dimension of ``source_dir``'s catalog, merge its later deliveries into
    it twice (the second merge changes nothing) and return the merged table."""
    store = _fresh_store(spark, "songs-upsert")
    schema = schemas.SONGS_WITH_DELIVERY
    base = star.songs_rows(tables.song_catalog(spark, source_dir)).withColumn(
        "delivered_at", F.lit(None).cast("timestamp_ntz"))
    store.write("songs", base, "initial", mode="overwrite")
    updates = stored(song_updates(tables.catalog_files(spark, source_dir)), "song-updates")
    for attempt in ("merge-1", "merge-2"):
        merged = merge_song_updates(store.read("songs", schema), updates)
        store.write("songs", merged, attempt, mode="overwrite")
    return store.read("songs", schema).select(*schemas.SONGS.fieldNames()).distinct()


# -- event table upkeep ------------------------------------------------------------------------

def dedupe_staging_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the log of ``source_dir`` with copies collapsed (one row per event, its first file
    and its number of copies) and return the written table."""
    store = _fresh_store(spark, "events-dedup")
    out = events_with_copies(tables.listen_events(spark, source_dir))
    store.write("events_dedup", out, "dedup", mode="overwrite")
    schema = out.schema
    return store.read("events_dedup", schema).select("source_file", *EVENT_COLUMNS,
                                                     "n_copies")


def redelivered_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events of ``source_dir``'s log delivered in more than one file."""
    return redelivered(tables.listen_events(spark, source_dir))


def late_event_rows(log_rows: DataFrame) -> DataFrame:
    """Log rows (repeats included) whose file is dated after the UTC day they happened."""
    d = log_rows.where(F.col("ts").isNotNull()).select(
        "source_file", "session_id", "item_in_session", "ts",
        event_date("ts").alias("event_date"), file_date("source_file").alias("file_date"))
    return d.where(F.col("file_date") > F.col("event_date")).withColumn(
        "days_late", F.datediff("file_date", "event_date"))


def late_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late-arriving rows of ``source_dir``'s log."""
    return late_event_rows(tables.listen_events(spark, source_dir))


def partition_events_by_day_into(log_rows: DataFrame, store: TableStore,
                                 batch_id: str) -> DataFrame:
    """Store every log row in the partition of its UTC event date (NULL ``ts`` in the NULL
    partition) as table ``events_by_day``, replacing its earlier content; returns rows and files
    per partition."""
    spark = log_rows.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range-partitioning on (date, ts) gives each task a contiguous slice of time: it writes
    # files for one or two dates instead of every date, and a busy day is split over tasks.
    dated = log_rows.withColumn("event_date", event_date("ts"))
    ordered = dated.repartitionByRange(n, F.col("event_date").asc_nulls_first(),
                                       F.col("ts").asc_nulls_first())
    store.write("events_by_day", ordered, batch_id, mode="overwrite",
                partition_by=("event_date",))
    stored = store.read("events_by_day", dated.schema)
    return stored.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("source_file").alias("n_files"))


def partition_events_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store ``source_dir``'s log partitioned by event date (twice: the rerun replaces) and
    return rows and files per date."""
    store = _fresh_store(spark, "events-by-day")
    log_rows = tables.listen_events(spark, source_dir)
    partition_events_by_day_into(log_rows, store, "run-1")
    return partition_events_by_day_into(log_rows, store, "run-2")
