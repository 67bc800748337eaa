"""Song catalog deliveries: one JSON song file per row, loaded by key name.

Each body's keys fill the staging columns of the same name. Coordinates are declared as text, so
a JSON number there becomes its text exactly as written (``-90.50`` stays ``-90.50``).
``duration`` is truncated to whole seconds and ``num_songs``/``year`` must be integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources import tables
from starmart.sources.json_records import JsonField, parse_json_records

# Staging columns of the song table in order, with the kind of value each holds.
STAGING_SONG_KINDS = [
    ("num_songs", "int"), ("artist_id", "string"), ("artist_latitude", "string"),
    ("artist_longitude", "string"), ("artist_location", "string"), ("artist_name", "string"),
    ("song_id", "string"), ("title", "string"), ("duration", "whole"), ("year", "int"),
]

SONG_FIELDS = [JsonField(name, f"$['{name}']", kind) for name, kind in STAGING_SONG_KINDS]


def parse_catalog_files(files: DataFrame) -> DataFrame:
    """Every delivery with its typed staging columns, ``reason`` and ``column_name``.

    A body that repeats a key is not a single well-formed object for this load and is
    rejected as ``not_json``.
    """
    return parse_json_records(files, "body", SONG_FIELDS, repeated_key_reason="not_json")


def staging_songs_from_parsed(parsed: DataFrame) -> DataFrame:
    """Accepted bodies as ``staging_songs`` rows; a path delivered twice gives two rows."""
    return parsed.where(F.col("reason").isNull()).select(
        *[name for name, _ in STAGING_SONG_KINDS])


def rejected_files_from_parsed(parsed: DataFrame) -> DataFrame:
    """Rejected deliveries with reason and first failing column. A blank body is not an
    object and counts as ``not_json``."""
    reason = F.when(F.col("reason") == "blank", F.lit("not_json")).otherwise(F.col("reason"))
    return parsed.where(F.col("reason").isNotNull()).select(
        "path", "delivered_at", reason.alias("reason"), "column_name")


def rejected_catalog_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog deliveries of ``source_dir`` that the song load rejects, with reasons."""
    return rejected_files_from_parsed(parse_catalog_files(tables.catalog_files(spark, source_dir)))
