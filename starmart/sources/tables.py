"""Readers for the stored input tables.

Every reader returns a lazy scan: column pruning and filters applied later reach the Parquet
reader (``ReadSchema`` / ``PushedFilters`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored below ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def listen_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed copy of the activity log files, one row per logged app event."""
    return read_table(spark, source_dir, "listen_events")


def song_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Song metadata, one row per catalog song file as loaded."""
    return read_table(spark, source_dir, "song_catalog")


def event_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw JSON log lines ``(file, line_no, line)`` of a log delivery."""
    return read_table(spark, source_dir, "event_lines")


def event_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ordered JSON path list ``(col_index, json_path)`` for loading log lines."""
    return read_table(spark, source_dir, "event_paths")


def catalog_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog deliveries ``(path, body, delivered_at)``, one JSON song file per row."""
    return read_table(spark, source_dir, "catalog_files")
