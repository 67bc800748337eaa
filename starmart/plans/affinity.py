"""Songs that are heard together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import is_play
from starmart.operators.similar_sets import nearest_by_sets
from starmart.sources import tables


def songs_played_together_rows(log: DataFrame, k: int = 10) -> DataFrame:
    """For every played song the ``k`` songs that most share its sessions: sessions holding both,
    divided by sessions holding at least one. A song is an (artist, title) pair as the player
    reported it; plays without either are left out, and playing a song again adds nothing."""
    near = nearest_by_sets(log.where(is_play()), ["artist", "song"], "session_id", k)
    return near.select("artist", "song", "rank", F.col("other.artist").alias("other_artist"),
                       F.col("other.song").alias("other_song"), "n_shared", "similarity")


def songs_played_together(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """'Listeners also played': the ten closest companions of every song in the stored log."""
    return songs_played_together_rows(tables.listen_events(spark, source_dir), k)
