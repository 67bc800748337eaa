"""Raw activity-log lines: typed loading through the ordered JSON path list, rejects, key
inventory and file inventory.

A log delivery arrives as ``(file, line_no, line)`` rows, one JSON object per line. The path list
``(col_index, json_path)`` says which JSON path fills the i-th staging column; it is a small
configuration table (one row per staging column) and is read once on the Spark driver to build the
column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import file_date, is_blank
from starmart.sources import tables
from starmart.sources.json_records import JsonField, is_one_object, parse_json_records

# Staging columns of the event table in order, with the kind of value each holds.
STAGING_EVENT_KINDS = [
    ("artist", "string"), ("auth", "string"), ("first_name", "string"), ("gender", "string"),
    ("item_in_session", "int"), ("last_name", "string"), ("length", "whole"),
    ("level", "string"), ("location", "string"), ("method", "string"), ("page", "string"),
    ("registration", "double"), ("session_id", "int"), ("song", "string"), ("status", "int"),
    ("ts", "bigint"), ("user_agent", "string"), ("user_id", "int"),
]

# The JSON keys of a log line, in staging column order: the default path list.
DEFAULT_EVENT_KEYS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "method", "page", "registration", "sessionId", "song", "status", "ts",
    "userAgent", "userId",
]


def default_event_paths(spark: SparkSession) -> DataFrame:
    """The default path list as a ``(col_index, json_path)`` table."""
    rows = [(i, f"$['{k}']") for i, k in enumerate(DEFAULT_EVENT_KEYS, 1)]
    return spark.createDataFrame(rows, "col_index int, json_path string")


def event_fields(paths: DataFrame) -> list[JsonField]:
    """Staging fields bound to the paths of ``paths``, checked to hold one path per column."""
    n_cols = len(STAGING_EVENT_KINDS)
    rows = paths.select("col_index", "json_path").limit(n_cols + 1).collect()
    by_index = {r["col_index"]: r["json_path"] for r in rows}
    if len(rows) != n_cols or sorted(by_index) != list(range(1, n_cols + 1)):
        raise ValueError(f"the path list must hold col_index 1..{n_cols} once each")
    return [JsonField(name, by_index[i], kind)
            for i, (name, kind) in enumerate(STAGING_EVENT_KINDS, 1)]


def parse_event_lines(lines: DataFrame, paths: DataFrame) -> DataFrame:
    """Every line with its typed staging columns, ``reason`` and ``column_name``."""
    return parse_json_records(lines, "line", event_fields(paths))


def staging_events_from_parsed(parsed: DataFrame) -> DataFrame:
    """Accepted lines as ``staging_events`` rows; repeated lines stay repeated."""
    return parsed.where(F.col("reason").isNull()).select(
        *[name for name, _ in STAGING_EVENT_KINDS])


def rejected_lines_from_parsed(parsed: DataFrame) -> DataFrame:
    """Rejected lines (blank lines are skipped, not rejected) with reason and column."""
    return parsed.where(F.col("reason").isNotNull() & (F.col("reason") != "blank")).select(
        "file", "line_no", "reason", "column_name")


def validate_event_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw log line of ``source_dir`` that the event load rejects, with the reason:
    ``not_json``, ``repeated_key`` or ``bad_value`` (with the first failing column)."""
    parsed = parse_event_lines(tables.event_lines(spark, source_dir),
                               tables.event_paths(spark, source_dir))
    return rejected_lines_from_parsed(parsed)


def json_key_rows(lines: DataFrame, paths: DataFrame) -> DataFrame:
    """Top-level keys of the lines that are exactly one JSON object: lines holding each key
    (a key repeated in a line counts once) and whether the path list loads it."""
    objects = lines.where(is_one_object(F.col("line")))
    keys = objects.select(F.explode(F.array_distinct(F.json_object_keys("line")))
                          .alias("key_name"))
    counts = keys.groupBy("key_name").agg(F.count(F.lit(1)).alias("n_lines"))
    # The path list is a configuration table with one row per staging column (checked here),
    # so broadcasting it is bounded.
    event_fields(paths)
    listed = F.broadcast(paths.select("json_path").distinct())
    cond = F.concat(F.lit("$['"), counts["key_name"], F.lit("']")) == listed["json_path"]
    return counts.join(listed, cond, "left").select(
        "key_name", "n_lines", listed["json_path"].isNotNull().alias("in_path_list"))


def json_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key inventory of the raw log lines of ``source_dir`` against its path list."""
    return json_key_rows(tables.event_lines(spark, source_dir),
                         tables.event_paths(spark, source_dir))


# Folder of the raw log delivery inventoried by default.
DEFAULT_LOG_PREFIX = "log_data_east/"


def log_file_inventory(lines: DataFrame, prefix: str = DEFAULT_LOG_PREFIX) -> DataFrame:
    """One row per file whose path starts with ``prefix`` (any depth below it): all lines,
    blank lines and the date in its name."""
    inside = lines.where(F.col("file").startswith(prefix))
    per_file = inside.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(is_blank("line"), 1)).alias("n_blank"))
    return per_file.select("file", "n_lines", "n_blank", file_date("file").alias("file_date"))


def scan_log_prefix(spark: SparkSession, source_dir: str,
                    prefix: str = DEFAULT_LOG_PREFIX) -> DataFrame:
    """File inventory of the raw log lines of ``source_dir`` below ``prefix``."""
    return log_file_inventory(tables.event_lines(spark, source_dir), prefix)
