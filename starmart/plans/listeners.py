"""How many people listen: at one moment, and in common between months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.columns import event_date, is_play, user_id_text
from starmart.operators.topk import top_k
from starmart.plans.store import TableStore
from starmart.session import new_output_dir
from starmart.sources import tables

HOUR, DAY = 3600, 86_400


def listening_spans(log: DataFrame) -> DataFrame:
    """The seconds in which each user listens, as spans that do not overlap: ``uid, hour, start, end``
    (seconds since 1970, the end excluded). Spans are cut at full hours, so a busy user is many
    groups, and a user with several plays at once counts once."""
    start = F.expr("ts div 1000")
    end = start + F.col("length").try_cast("long")
    plays = log.where(is_play() & F.col("ts").isNotNull()).select(
        user_id_text("user_id").alias("uid"), start.alias("start"), end.alias("end")).where(
            F.col("uid").isNotNull() & (F.col("end") > F.col("start")))
    hour = lambda second: F.floor(F.col(second) / HOUR)
    pieces = plays.withColumn("hour", F.explode(F.sequence(
        hour("start"), F.floor((F.col("end") - 1) / HOUR)))).select(
            "uid", "hour", F.greatest("start", F.col("hour") * HOUR).alias("start"),
            F.least("end", (F.col("hour") + 1) * HOUR).alias("end")).distinct()
    before = Window.partitionBy("uid", "hour").orderBy("start", "end").rowsBetween(
        Window.unboundedPreceding, -1)
    covered = F.greatest("start", F.coalesce(F.max("end").over(before), F.col("start")))
    return pieces.withColumn("start", covered).where(F.col("end") > F.col("start"))


def peak_concurrent_listeners_rows(log: DataFrame) -> DataFrame:
    """For each date the most users listening in one second, and the first such second."""
    spans = listening_spans(log)
    steps = spans.select("hour", F.inline(F.array(
        F.struct(F.col("start").alias("second"), F.lit(1).alias("step")),
        F.struct(F.col("end").alias("second"), F.lit(-1).alias("step"))))).groupBy(
            "hour", "second").agg(F.sum("step").alias("step"))
    # Every span lies inside its hour, so each hour starts from zero and has at most 3601 steps.
    so_far = Window.partitionBy("hour").orderBy("second")
    levels = steps.withColumn("users", F.sum("step").over(so_far)).where(F.col("users") > 0)
    best = levels.groupBy(F.floor(F.col("hour") * HOUR / DAY).cast("int").alias("day")).agg(
        F.min(F.struct((-F.col("users")).alias("less"), "second")).alias("peak"))
    return best.select(F.date_from_unix_date("day").alias("event_date"),
                       (-F.col("peak.less")).alias("peak_users"),
                       F.timestamp_add("SECOND", F.col("peak.second"), F.expr(
                           "TIMESTAMP_NTZ '1970-01-01 00:00:00'")).alias("peak_time"))


def peak_concurrent_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily listening peaks of the stored log, for sizing the streaming servers."""
    return peak_concurrent_listeners_rows(tables.listen_events(spark, source_dir))


# Users kept in a summary. The error of an estimate is about one part in the root of this number.
SUMMARY_USERS = 8192
_DAILY = T.StructType([T.StructField("event_date", T.DateType()),
                       T.StructField("users", T.ArrayType(T.LongType()))])


def daily_user_summaries(log: DataFrame, size: int = SUMMARY_USERS) -> DataFrame:
    """For each date the ``size`` smallest hashes of its active users: a sample of the users that is
    the same however often and in whatever order they appear, and that merges with other days'."""
    users = log.where(F.col("ts").isNotNull() & (F.col("user_id") != "")).select(
        event_date("ts").alias("event_date"), F.xxhash64("user_id").alias("user")).distinct()
    return top_k(users, size, [F.col("user")], ["event_date"]).groupBy("event_date").agg(
        F.sort_array(F.collect_list("user")).alias("users"))


def shared_users(summaries: DataFrame, size: int = SUMMARY_USERS) -> DataFrame:
    """For each two months with active users: estimates of the users active in either and in both.

    The smallest hashes of two months together are a random sample of all their users. Their
    largest hash tells how many users there are, and the share found in both months how many they
    have in common. With fewer than ``size`` users the numbers are exact.
    """
    daily = summaries.select(F.trunc("event_date", "month").alias("month"),
                             F.explode("users").alias("user")).distinct()
    monthly = top_k(daily, size, [F.col("user")], ["month"]).drop("rank")
    months = [r[0] for r in summaries.select(F.trunc("event_date", "month")).distinct().collect()]
    other = F.explode(F.array(*[F.lit(m) for m in months])) if months else F.col("month")
    pairs = monthly.withColumn("other", other).groupBy(
        F.least("month", "other").alias("month"), F.greatest("month", "other").alias("other_month"),
        "user").agg(F.count(F.lit(1)).alias("n"))
    in_both = (F.col("n") == 2) | (F.col("month") == F.col("other_month"))
    kept = top_k(pairs.withColumn("both", in_both.cast("int")), size, [F.col("user")],
                 ["month", "other_month"])
    found = kept.groupBy("month", "other_month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("both").alias("both"), F.max("user").alias("last"))
    share = (F.col("last").cast("double") + 2.0 ** 63) / 2.0 ** 64
    either = F.when(F.col("n") < size, F.col("n").cast("double")).otherwise((size - 1) / share)
    return found.select("month", "other_month", either.alias("approx_either"),
                        (either * F.col("both") / F.col("n")).alias("approx_both"))


def shared_users_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store one summary of active users per date and estimate from the summaries alone how many
    users any two months have in common."""
    store = TableStore(spark, new_output_dir(spark, "user-summaries"))
    store.write("daily_users", daily_user_summaries(tables.listen_events(spark, source_dir)), "all")
    return shared_users(store.read("daily_users", _DAILY))
