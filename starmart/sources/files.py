"""Readers for raw JSON deliveries stored as files below a prefix, at any folder depth.

Log files hold one JSON object per line; song files hold one JSON object each. Both readers
return the row shapes the loaders take (``(file, line_no, line)`` and
``(path, body, delivered_at)``), so the same load jobs serve stored tables and raw folders.
Any Hadoop-compatible URI works (``hdfs://``, ``s3a://``, ``file:``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.session import stored


def read_log_lines(spark: SparkSession, prefix: str, pattern: str = "*") -> DataFrame:
    """Every line of every log file below ``prefix`` as ``(file, line_no, line)``.

    Only a line feed ends a line. Large files are read by several tasks: each split numbers its
    own lines, and the lines of the splits before it in the same file are added afterwards, from
    one summary row per split. The lines are stored once, so that both steps see one numbering.
    """
    read = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
            .text(prefix, lineSep="\n")
            .select(F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("split"),
                    F.monotonically_increasing_id().alias("row"), F.col("value").alias("line")))
    lines = stored(read, "log-lines")
    splits = lines.groupBy("file", "split").agg(
        F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select("file", "split", (
        F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(offsets, ["file", "split"]).select(
        "file", (F.col("row") + F.col("shift")).cast("int").alias("line_no"), "line")


def read_song_files(spark: SparkSession, prefix: str, pattern: str = "*") -> DataFrame:
    """Every song file below ``prefix`` as ``(path, body, delivered_at)``, the delivery time
    being the file's modification time (UTC wall clock)."""
    files = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
             .text(prefix, wholetext=True))
    # Modification instant as a UTC wall clock, independent of the session time zone.
    seconds = F.unix_seconds(F.col("_metadata.file_modification_time"))
    delivered = F.timestamp_add("SECOND", seconds, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))
    return files.select(F.col("_metadata.file_path").alias("path"),
                        F.col("value").alias("body"), delivered.alias("delivered_at"))


def read_path_list(spark: SparkSession, path: str) -> DataFrame:
    """A path-list file, a JSON object whose key ``jsonpaths`` lists one JSON path per staging
    column, as ``(col_index, json_path)``."""
    listed = spark.read.text(path, wholetext=True).select(
        F.from_json("value", "jsonpaths array<string>")["jsonpaths"].alias("paths"))
    return listed.select(F.posexplode("paths").alias("pos", "json_path")).select(
        (F.col("pos") + 1).alias("col_index"), "json_path")


def count_files(spark: SparkSession, prefix: str, pattern: str = "*") -> int:
    """Number of files below ``prefix``, empty ones included; no content is read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", pattern).load(prefix).select("path").count())
