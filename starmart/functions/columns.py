"""Event-time, calendar and key expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation and
never depend on the session time zone: times are ``TIMESTAMP_NTZ`` wall clocks in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Page value that marks a song play in the activity log.
PLAY_PAGE = "NextSong"

# Columns of the activity log other than the file it came from, in table order. Two log rows
# that agree on all of them are copies of one event.
EVENT_COLUMNS = [
    "artist", "auth", "first_name", "gender", "item_in_session", "last_name", "length",
    "level", "location", "method", "page", "registration", "session_id", "song", "status",
    "ts", "user_agent", "user_id",
]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def start_time(ts: str | Column = "ts") -> Column:
    """1970-01-01 00:00:00 plus ``ts div 1000`` seconds, as a zone-free timestamp.

    ``ts`` is epoch milliseconds; ``div`` truncates toward zero, so a play is placed in the second
    it started. NULL stays NULL.
    """
    seconds = _div_1000(_col(ts))
    return F.timestamp_add("SECOND", seconds, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))


def _div_1000(c: Column) -> Column:
    # Integer division truncating toward zero, like SQL ``div``: subtract the remainder (which
    # has the sign of the dividend) and divide exactly.
    return ((c - c % 1000) / 1000).cast("long")


def event_date(ts: str | Column = "ts") -> Column:
    """Calendar date of :func:`start_time`."""
    return F.to_date(start_time(ts))


def wall_seconds(t: str | Column) -> Column:
    """Whole seconds from 1970 to a zone-free timestamp by its own calendar, whatever the
    session's time zone and its clock changes."""
    c = _col(t)
    return (F.unix_date(c.cast("date")).cast("long") * 86400 + F.hour(c) * 3600
            + F.minute(c) * 60 + F.extract(F.lit("SECOND"), c).cast("long"))


def hour_bucket(t: str | Column) -> Column:
    """Whole hours since 1970 of a zone-free timestamp: a non-decreasing bucket of time used to
    split one user's long history over many tasks."""
    return F.floor(wall_seconds(t) / 3600).cast("long")


def weekday_from_sunday(t: str | Column) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return F.dayofweek(_col(t)) - 1


def iso_week_monday(d: str | Column) -> Column:
    """Date of the Monday that starts the ISO week of date ``d``."""
    d = _col(d)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def user_id_int(c: str | Column = "user_id") -> Column:
    """The log's textual user id as an int; the logged-out id ``''`` becomes NULL."""
    return F.nullif(_col(c), F.lit("")).cast("int")


def user_id_text(c: str | Column = "user_id") -> Column:
    """The log's textual user id, NULL for the logged-out id ``''`` (for distinct counts)."""
    return F.nullif(_col(c), F.lit(""))


def is_play(page: str | Column = "page") -> Column:
    """True for song plays, NULL for a NULL page (so filters and conditional counts treat it as
    no play). A plain equality, so the filter reaches the Parquet reader."""
    return _col(page) == F.lit(PLAY_PAGE)


def truncate_to_whole(c: str | Column, scale: int = 0, precision: int = 18) -> Column:
    """Number truncated toward zero to ``decimal(precision, scale)``.

    The warehouse's bulk load cuts extra digits rather than rounding them (152.92 loads as 152);
    a plain decimal cast would round.
    """
    wide = _col(c).cast("decimal(38,18)")
    step = F.lit(f"1e-{scale}" if scale else "1").cast("decimal(38,18)")
    return (wide - wide % step).cast(f"decimal({precision},{scale})")


def file_date(path: str | Column) -> Column:
    """The ``YYYY-MM-DD`` date written in a log file name, NULL when the name holds none."""
    name = F.regexp_extract(_col(path), r"([^/]*)$", 1)
    text = F.regexp_extract(name, r"(\d{4}-\d{2}-\d{2})", 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def is_blank(text: str | Column) -> Column:
    """True for NULL, empty or white-space-only text."""
    t = _col(text)
    return t.isNull() | t.rlike(r"^\s*$")
