"""Deciding which rows share a file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.dense_index import dense_index


def spread_over_buckets(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """``df`` partitioned for writing a table bucketed by ``key``: a task writes whole buckets, but a
    bucket with more than its share of the rows is written by several tasks, one file each.

    The table of shares has one row per bucket, so broadcasting it is bounded by ``buckets``.
    """
    bucket = F.pmod(F.hash(key), F.lit(buckets))  # the number Spark gives the row's bucket
    sizes = df.groupBy(bucket.alias("__bucket")).agg(F.count(F.lit(1)).alias("__n")).checkpoint()
    share = (sizes.agg(F.sum("__n")).first()[0] or 0) / buckets
    writers = sizes.select("__bucket", F.ceil(F.col("__n") / (share or 1)).alias("__writers"))
    marked = df.withColumn("__bucket", bucket).join(F.broadcast(writers), "__bucket")
    writer = F.pmod(F.xxhash64(*df.columns), F.col("__writers"))
    return marked.repartition(2 * buckets, "__bucket", writer).select(*df.columns)


def file_numbers(df: DataFrame, first: str, second: str, unique: str, n_files: int) -> DataFrame:
    """``df`` with ``file_no``: ``n_files`` equally large groups of rows (fewer only for fewer rows),
    such that a value of ``first`` and a value of ``second`` each occur in few of them.

    Rows are cut into slices by ``first`` and each slice by ``second``, like a map into squares: a
    lookup by either column meets about the square root of all groups. ``unique`` tells rows apart,
    so that a value in a large share of the rows is cut like any other.
    """
    n, slices = df.count(), max(1, round(n_files ** 0.5))
    by_first = dense_index(df, [first, second, unique], "__place")
    cut = by_first.withColumn("__slice", F.floor(F.col("__place") * slices / max(n, 1)))
    placed = dense_index(cut, ["__slice", second, first, unique], "__at")
    return placed.select(*df.columns, F.floor(F.col("__at") * n_files / max(n, 1)).cast("int")
                         .alias("file_no"))
