"""Matching song plays to catalog rows by artist name and title.

The log names a song by the artist and title the player reported; the catalog holds the ids. The
match is an exact equi-join on both strings (case, blanks and Unicode form matter; NULL never
matches). It is many-to-many: a catalog pair held by two song ids yields two rows per play.

Scale notes: the catalog side is cut to the distinct columns the caller needs before the join, so
catalog copies never multiply plays. The join strategy is left to the optimizer (a broadcast
join only when the catalog side is measured or estimated below the broadcast threshold,
otherwise a sort-merge join). One hit song can carry a large share of all plays, so joins of raw
plays use :func:`split_hot_keys_match`, which spreads each hot key over several tasks
explicitly; joins of pre-aggregated keys use :func:`match_catalog`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def catalog_pairs(catalog: DataFrame, columns: Sequence[str] = ("song_id", "artist_id")
                  ) -> DataFrame:
    """Distinct ``(artist_name, title, *columns)`` rows with both match keys present."""
    return (catalog.where(F.col("artist_name").isNotNull() & F.col("title").isNotNull())
            .select("artist_name", "title", *columns).distinct())


def match_catalog(plays: DataFrame, catalog: DataFrame, how: str = "inner",
                  artist: str = "artist", song: str = "song") -> DataFrame:
    """Join plays to catalog rows whose ``artist_name``/``title`` equal the play's artist/song.

    ``catalog`` must carry ``artist_name`` and ``title``; its other columns are added to each
    matched play. ``how`` is any join type, for example ``left_anti`` for unmatched plays.
    """
    cond = (plays[artist] == catalog["artist_name"]) & (plays[song] == catalog["title"])
    joined = plays.join(catalog, cond, how)
    if how in ("left_anti", "left_semi"):
        return joined
    return joined.drop(catalog["artist_name"], catalog["title"])


def split_hot_keys_match(plays: DataFrame, catalog: DataFrame, artist: str = "artist",
                         song: str = "song", partitions: int | None = None,
                         told_apart_by: Sequence[str] | None = None) -> DataFrame:
    """:func:`match_catalog` (inner) with hot (artist, title) keys split over several tasks.

    Plays are counted per key (combined map-side, two columns read). A key holding at least
    ``1/partitions`` of all plays is hot; there are at most ``partitions`` of them, so the hot-key
    table has a proven size bound and is broadcast. A hot key with ``c`` plays is split into
    ``ceil(c * partitions / total)`` salt values, each about one partition's worth of plays:
    its plays take one each, and its catalog rows (few per key) are repeated once per salt. Other
    keys keep salt 0. The join on (artist, title, salt) then gives exactly the rows of the plain
    join.

    A play must get the same salt when a lost task runs again. ``told_apart_by`` names the columns
    that differ between any two plays; the salt is a hash of them. Without it the salt comes from
    the row number, which spreads copies of one play too, but is stable only for plays read
    straight from files or a stored table: never leave it out after a shuffle.
    """
    spark = plays.sparkSession
    p = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    row = F.xxhash64(*told_apart_by) if told_apart_by else F.monotonically_increasing_id()
    keyed = plays.where(F.col(artist).isNotNull() & F.col(song).isNotNull()).withColumn(
        "__row", row)
    # One row per distinct key: written once to the checkpoint folder, so the total and the
    # hot-key table below read it instead of scanning the plays again.
    counts = keyed.groupBy(F.col(artist).alias("__a"), F.col(song).alias("__s")).agg(
        F.count(F.lit(1)).alias("__c")).checkpoint()
    # One number: the plays that can match at all.
    total = counts.agg(F.sum("__c")).first()[0] or 0
    threshold = max(total / p, 1)
    hot = F.broadcast(counts.where(F.col("__c") >= threshold).select(
        "__a", "__s", F.ceil(F.col("__c") / threshold).cast("int").alias("__splits")))
    play_side = keyed.join(hot, (keyed[artist] == hot["__a"]) & (keyed[song] == hot["__s"]),
                           "left")
    play_side = play_side.withColumn(
        "__salt", F.when(F.col("__splits").isNull(), F.lit(0))
        .otherwise(F.pmod(F.xxhash64("__row"), F.col("__splits")))).drop(
            "__a", "__s", "__splits", "__row")
    cat_side = catalog.join(hot, (catalog["artist_name"] == hot["__a"])
                            & (catalog["title"] == hot["__s"]), "left")
    salts = F.when(F.col("__splits").isNull(), F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(0), F.col("__splits") - 1))
    cat_side = cat_side.withColumn("__salt", F.explode(salts)).drop("__a", "__s", "__splits")
    cond = ((play_side[artist] == cat_side["artist_name"]) & (play_side[song] == cat_side["title"])
            & (play_side["__salt"] == cat_side["__salt"]))
    joined = play_side.join(cat_side, cond, "inner")
    return joined.drop(play_side["__salt"], cat_side["__salt"], cat_side["artist_name"],
                       cat_side["title"])
