"""Declared schemas of the staging, star and quarantine tables, and the star keys."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Column types used by the tables.
_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "whole": DecimalType(18, 0),
    "timestamp_ntz": TimestampNTZType(),
}


def struct(columns: list[tuple[str, str]]) -> StructType:
    """A schema of nullable columns from ``(name, type)`` pairs (types as in ``_TYPES``)."""
    return StructType([StructField(name, _TYPES[kind], True) for name, kind in columns])


# The stored activity log: the typed copy of the log files (user id still text).
LISTEN_EVENTS = struct([
    ("source_file", "string"), ("artist", "string"), ("auth", "string"),
    ("first_name", "string"), ("gender", "string"), ("item_in_session", "int"),
    ("last_name", "string"), ("length", "double"), ("level", "string"), ("location", "string"),
    ("method", "string"), ("page", "string"), ("registration", "double"),
    ("session_id", "bigint"), ("song", "string"), ("status", "int"), ("ts", "bigint"),
    ("user_agent", "string"), ("user_id", "string"),
])

# Raw log lines of a delivery.
EVENT_LINES = struct([("file", "string"), ("line_no", "int"), ("line", "string")])

# Song files of a delivery.
CATALOG_FILES = struct([("path", "string"), ("body", "string"), ("delivered_at", "timestamp_ntz")])

STAGING_EVENTS = struct([
    ("artist", "string"), ("auth", "string"), ("first_name", "string"), ("gender", "string"),
    ("item_in_session", "int"), ("last_name", "string"), ("length", "whole"),
    ("level", "string"), ("location", "string"), ("method", "string"), ("page", "string"),
    ("registration", "double"), ("session_id", "int"), ("song", "string"), ("status", "int"),
    ("ts", "bigint"), ("user_agent", "string"), ("user_id", "int"),
])

STAGING_SONGS = struct([
    ("num_songs", "int"), ("artist_id", "string"), ("artist_latitude", "string"),
    ("artist_longitude", "string"), ("artist_location", "string"), ("artist_name", "string"),
    ("song_id", "string"), ("title", "string"), ("duration", "whole"), ("year", "int"),
])

# The song catalog with the delivery each row came from (NULL: the original catalog).
CATALOG = StructType([*STAGING_SONGS.fields, *struct([("delivered_at", "timestamp_ntz")]).fields])

SONGPLAYS = struct([
    ("songplay_id", "bigint"), ("start_time", "timestamp_ntz"), ("user_id", "int"),
    ("level", "string"), ("song_id", "string"), ("artist_id", "string"),
    ("session_id", "int"), ("location", "string"), ("user_agent", "string"),
])

# The fact as stored partitioned by the date of start_time, for day-by-day replacement.
SONGPLAYS_BY_DAY = struct([
    ("songplay_id", "bigint"), ("start_time", "timestamp_ntz"), ("user_id", "int"),
    ("level", "string"), ("song_id", "string"), ("artist_id", "string"),
    ("session_id", "int"), ("location", "string"), ("user_agent", "string"),
    ("start_date", "date"),
])

USERS = struct([
    ("user_id", "int"), ("first_name", "string"), ("last_name", "string"),
    ("gender", "string"), ("level", "string"),
])

SONGS = struct([
    ("song_id", "string"), ("title", "string"), ("artist_id", "string"), ("year", "int"),
    ("duration", "whole"),
])

# Songs rows as stored by the catalog upsert: with the delivery time that produced them (NULL for
# rows of the original catalog).
SONGS_WITH_DELIVERY = struct([
    ("song_id", "string"), ("title", "string"), ("artist_id", "string"), ("year", "int"),
    ("duration", "whole"), ("delivered_at", "timestamp_ntz"),
])

ARTISTS = struct([
    ("artist_id", "string"), ("name", "string"), ("location", "string"),
    ("latitude", "whole"), ("longitude", "whole"),
])

TIME = struct([
    ("start_time", "timestamp_ntz"), ("hour", "int"), ("day", "int"), ("week", "int"),
    ("month", "int"), ("year", "int"), ("weekday", "int"),
])

# The copy of the activity log for outside analysts.
ANONYMOUS_LOG = struct([
    ("user_key", "string"), ("session_key", "string"), ("item_in_session", "int"),
    ("ts", "bigint"), ("page", "string"), ("level", "string"), ("gender", "string"),
    ("location", "string"), ("artist", "string"), ("song", "string"), ("length", "double"),
])

REJECTED_LINES = struct([
    ("file", "string"), ("line_no", "int"), ("reason", "string"), ("column_name", "string"),
])

REJECTED_FILES = struct([
    ("path", "string"), ("delivered_at", "timestamp_ntz"), ("reason", "string"),
    ("column_name", "string"),
])

# Table name -> schema, for every table a warehouse run writes.
TABLES = {
    "staging_events": STAGING_EVENTS,
    "staging_songs": STAGING_SONGS,
    "songplays": SONGPLAYS,
    "users": USERS,
    "songs": SONGS,
    "artists": ARTISTS,
    "time": TIME,
    "rejected_event_lines": REJECTED_LINES,
    "rejected_catalog_files": REJECTED_FILES,
}

# Declared primary key of each star table.
PRIMARY_KEYS = {
    "songplays": "songplay_id",
    "users": "user_id",
    "songs": "song_id",
    "artists": "artist_id",
    "time": "start_time",
}

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("songplays", "start_time", "time", "start_time"),
    ("songplays", "user_id", "users", "user_id"),
    ("songplays", "song_id", "songs", "song_id"),
    ("songplays", "artist_id", "artists", "artist_id"),
    ("songs", "artist_id", "artists", "artist_id"),
]
