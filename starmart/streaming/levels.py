"""Changes of users' subscription level, emitted while the log arrives and corrected by late rows.

A change belongs to two neighbouring rows of one user, so a row that arrives late can add a change,
move one or cancel one. What is emitted is therefore a log of corrections: a change with sign 1, and
the same change with sign -1 once it no longer holds. :func:`level_changes` adds them up; the sum
depends only on the rows that arrived, not on their order.

No task needs a whole user. Distinct rows are stored in few columns, and each micro-batch reads
those of the hours it adds to and corrects the changes inside them. Changes between hours follow from
one row per user and hour, its first and last level, of which each micro-batch compares only those of
the users it touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart import schemas
from starmart.functions.columns import hour_bucket, start_time, user_id_int
from starmart.plans.store import TableStore
from starmart.streaming.events import batch_id, read_landing, start_stream

CHANGE_COLUMNS = ["user_id", "ts", "session_id", "item_in_session", "from_level", "to_level"]
_CHANGES = schemas.struct([
    ("user_id", "int"), ("ts", "bigint"), ("session_id", "bigint"), ("item_in_session", "int"),
    ("from_level", "string"), ("to_level", "string"), ("sign", "int")])
# The first row of a user's hour with its level, and the level of the hour's last row. A row of a
# later micro-batch replaces the earlier one of the same user and hour.
_HOURS = schemas.struct([
    ("user_id", "int"), ("hour", "bigint"), ("ts", "bigint"), ("session_id", "bigint"),
    ("item_in_session", "int"), ("first_level", "string"), ("last_level", "string"),
    ("epoch", "bigint")])
_ROWS = schemas.struct([
    ("user_id", "int"), ("day", "bigint"), ("hour", "bigint"), ("ts", "bigint"),
    ("session_id", "bigint"), ("item_in_session", "int"), ("level", "string")])
_ORDER = ["ts", "session_id", "item_in_session", "level"]


def add_to_hours(known: DataFrame, arrived: DataFrame) -> DataFrame:
    """The rows of both, marked inside their user's hour: ``fresh`` for the first copy of a row that
    is not ``known``; ``before`` and ``known_before`` hold the level of the row just before it among
    all rows and, for known rows, among the known ones (structs, NULL for the first row)."""
    rows = known.withColumn("known", F.lit(True)).union(arrived.withColumn("known", F.lit(False)))
    in_order = Window.partitionBy("user_id", "hour").orderBy(*_ORDER, F.desc("known"))
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    level, row = F.struct("level"), F.struct(*_ORDER)
    return rows.select(
        "*", F.lag(level).over(in_order).alias("before"),
        F.when(F.col("known"), F.last(F.when(F.col("known"), level), ignorenulls=True).over(earlier))
        .alias("known_before"),
        (~F.col("known") & ~F.lag(row).over(in_order).eqNullSafe(row)).alias("fresh"))


def changes_inside_hours(marked: DataFrame) -> DataFrame:
    """Corrections of the changes inside hours, from the rows of :func:`add_to_hours`."""
    def change(before: str, sign: int) -> Column:
        differs = F.col(before).isNotNull() & ~F.col(before)["level"].eqNullSafe(F.col("level"))
        return F.when(differs, F.struct(F.col(before)["level"].alias("from_level"),
                                        F.lit(sign).alias("sign")))
    both = F.array_compact(F.array(change("before", 1), change("known_before", -1)))
    return marked.select(*CHANGE_COLUMNS[:4], F.col("level").alias("to_level"),
                         F.inline(both)).groupBy(*CHANGE_COLUMNS).agg(
        F.sum("sign").cast("int").alias("sign")).where("sign != 0")


def changes_between_hours(hours: DataFrame) -> DataFrame:
    """Changes from the last row of a user's hour to the first row of the user's next one."""
    latest = hours.groupBy("user_id", "hour").agg(
        F.max_by(F.struct("ts", "session_id", "item_in_session", "first_level", "last_level"),
                 "epoch").alias("row")).select("user_id", "hour", "row.*")
    before = F.lag("last_level").over(Window.partitionBy("user_id").orderBy("hour"))
    return latest.withColumn("from_level", before).where(
        F.col("from_level") != F.col("first_level")).select(
            *CHANGE_COLUMNS[:4], "from_level", F.col("first_level").alias("to_level"))


def level_changes_stream(spark: SparkSession, landing: str, store: TableStore, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Follow the arriving log and append every change of a user's level, and every correction of
    one, to ``level_change_log``.

    Rows with a user and a ``ts`` count, on any page, in the order of ``ts``, session, item and
    level; repeated rows change nothing. A micro-batch that ran before a stop is not counted again.
    """
    def on_batch(batch: DataFrame, epoch: int) -> None:
        bid = batch_id(epoch)
        if store.is_committed("level_change_log", bid):
            return
        batch.persist()
        # One number per day that the micro-batch spans. Stored rows are clustered by day, so that
        # Parquet statistics skip the others.
        days = [r[0] for r in batch.select("day").distinct().collect()]
        touched = batch.select("user_id", "hour").distinct()
        stored = store.read("level_rows", _ROWS, exclude=(bid,)).where(F.col("day").isin(days))
        marked = add_to_hours(stored.join(touched, ["user_id", "hour"], "left_semi").select(
            *_ROWS.names), batch).persist()
        try:
            row = F.struct(*_ORDER)
            edges = marked.groupBy("user_id", "hour").agg(
                F.min(row).alias("first"), F.max(row).alias("last")).select(
                    "user_id", "hour", *[F.col("first")[c].alias(c) for c in _ORDER[:3]],
                    F.col("first")["level"].alias("first_level"),
                    F.col("last")["level"].alias("last_level"),
                    F.lit(epoch).cast("long").alias("epoch"))
            users = edges.select("user_id").distinct()
            known = store.read("level_hours", _HOURS, exclude=(bid,)).join(users, "user_id").select(
                *_HOURS.names)
            signed = lambda df, sign: df.withColumn("sign", F.lit(sign))
            across = signed(changes_between_hours(known.union(edges)), 1).union(
                signed(changes_between_hours(known), -1)).groupBy(*CHANGE_COLUMNS).agg(
                    F.sum("sign").cast("int").alias("sign")).where("sign != 0")
            inside = changes_inside_hours(marked)
            # Rows and hours are written first: without the log's commit the batch runs again, and
            # those it has already stored are the same and left out when it reads the earlier ones.
            store.write("level_rows", marked.where("fresh").select(*_ROWS.names), bid,
                        cluster_by=("day", "user_id"))
            store.write("level_hours", edges, bid, cluster_by=("user_id",))
            store.write("level_change_log", inside.union(across), bid)
        finally:
            marked.unpersist()
            batch.unpersist()

    rows = read_landing(spark, landing, schemas.LISTEN_EVENTS, max_files_per_trigger)
    hour = hour_bucket(start_time("ts"))
    levels = rows.where(F.col("ts").isNotNull() & (F.col("user_id") != "")).select(
        user_id_int("user_id").alias("user_id"), F.floor(hour / 24).alias("day"),
        hour.alias("hour"), "ts", "session_id", "item_in_session", "level")
    return start_stream(levels, on_batch, checkpoint, "level_changes")


def level_changes(store: TableStore) -> DataFrame:
    """The changes that hold after all rows that :func:`level_changes_stream` has read."""
    log = store.read("level_change_log", _CHANGES)
    return log.groupBy(*CHANGE_COLUMNS).agg(F.sum("sign").alias("sign")).where(
        F.col("sign") > 0).select(*CHANGE_COLUMNS)
