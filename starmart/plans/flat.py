"""The songplays fact joined with its dimensions into one flat table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import star
from starmart.plans.store import TableStore
from starmart.session import new_output_dir


def one_row_per_key(dimension: DataFrame, keys: list[str]) -> DataFrame:
    """The largest row of each key, comparing columns in table order (NULLs lowest, text in
    binary order): dimension ids repeat, and a join must not repeat plays."""
    return (dimension.groupBy(*[F.col(k).alias(f"key_{k}") for k in keys])
            .agg(F.max(F.struct(*dimension.columns)).alias("row")))


def with_columns_of(rows: DataFrame, dimension: DataFrame, keys: dict[str, str],
                    columns: dict[str, str]) -> DataFrame:
    """``rows`` with the named columns of their dimension row, NULL where there is none. ``keys``
    and ``columns`` give the name in ``rows`` of a dimension's column."""
    found = one_row_per_key(dimension, list(keys))
    same = [rows[name] == found[f"key_{k}"] for k, name in keys.items()]
    return rows.join(found, same, "left").select(
        *[rows[c] for c in rows.columns],
        *[F.col("row")[c].alias(name) for c, name in columns.items()])


def flat_songplays(songplays: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame,
                   time: DataFrame) -> DataFrame:
    """One row per play with the columns of its user, song, artist and time rows, NULL where a
    dimension has none.

    Each join moves all plays with what they carry, so songs and artists are looked up once for each
    pair of ids and their long texts are added last.
    """
    of_user = {c: c for c in ("first_name", "last_name", "gender")}
    of_song = {"title": "title", "year": "song_year", "duration": "duration"}
    of_artist = {"name": "artist_name", "location": "artist_location", "latitude": "latitude",
                 "longitude": "longitude"}
    of_time = {c: c for c in ("hour", "day", "week", "month", "year", "weekday")}

    pairs = songplays.select(F.col("song_id").alias("of_song"),
                             F.col("artist_id").alias("of_artist")).distinct()
    works = with_columns_of(with_columns_of(pairs, songs, {"song_id": "of_song"}, of_song),
                            artists, {"artist_id": "of_artist"}, of_artist)
    flat = with_columns_of(songplays, time, {"start_time": "start_time"}, of_time)
    flat = with_columns_of(flat, users, {"user_id": "user_id", "level": "level"}, of_user)
    flat = flat.join(works, flat["song_id"].eqNullSafe(works["of_song"])
                     & flat["artist_id"].eqNullSafe(works["of_artist"]), "left")
    return flat.select(*songplays.columns, *of_user.values(), *of_song.values(),
                       *of_artist.values(), *of_time.values())


def denormalize_songplays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star tables of ``source_dir``, store the flat table and return it."""
    store = TableStore(spark, new_output_dir(spark, "songplays-flat"))
    events, songs = star.staging_from_tables(spark, source_dir)
    flat = flat_songplays(star.songplays_rows(events, songs), star.users_rows(events),
                          star.songs_rows(songs), star.artists_rows(songs),
                          star.time_rows(events))
    store.write("songplays_flat", flat, "build")
    return store.read("songplays_flat", flat.schema)
