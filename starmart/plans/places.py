"""Where artists come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.nearby import nearest_places
from starmart.sources import tables


def nearest_artists_rows(catalog: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` artists nearest to each artist of the catalog, by great-circle distance between
    their closest places. Coordinates that are no numbers or lie outside of the globe are left out."""
    degrees = lambda c: F.col(c).try_cast("double")
    places = catalog.where(F.col("artist_id").isNotNull()).select(
        F.col("artist_id").alias("owner"), degrees("artist_latitude").alias("latitude"),
        degrees("artist_longitude").alias("longitude")).where(
            F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    return nearest_places(places, k).select(
        F.col("owner").alias("artist_id"), "rank", F.col("other").alias("other_artist_id"),
        "distance_km")


def nearest_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Neighbouring artists for local line-ups."""
    return nearest_artists_rows(tables.song_catalog(spark, source_dir))
