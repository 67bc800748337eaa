"""Graph views of listening: artist-to-artist transitions and listener communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import is_play, user_id_int
from starmart.operators.graph import pagerank, shared_neighbor_components
from starmart.plans.reports import play_transitions
from starmart.session import stored
from starmart.sources import tables


def artist_transition_edges(log: DataFrame) -> DataFrame:
    """Weighted artist-to-next-artist edges from consecutive plays within sessions (NULL and
    repeated artists dropped); ``w`` is the number of such transitions."""
    t = play_transitions(log).where(
        F.col("from_artist").isNotNull() & F.col("to_artist").isNotNull()
        & (F.col("from_artist") != F.col("to_artist")))
    return t.groupBy(F.col("from_artist").alias("src"), F.col("to_artist").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w"))


def artist_transition_rank_rows(log: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of every played artist over the transition graph."""
    nodes = (log.where(is_play() & F.col("artist").isNotNull())
             .select(F.col("artist").alias("node")).distinct())
    # Both are read several times; stored, the log is scanned and shuffled once for each.
    ranks = pagerank(stored(artist_transition_edges(log), "transitions"),
                     stored(nodes, "artists"), damping)
    return ranks.select(F.col("node").alias("artist"), "rank")


def listener_component_rows(log: DataFrame) -> DataFrame:
    """Users linked through artists they both played: each user's component (named by its
    smallest user id) and the component's number of users."""
    plays = log.where(is_play() & F.col("artist").isNotNull() & (F.col("user_id") != ""))
    edges = plays.select(user_id_int("user_id").cast("long").alias("u"), F.col("artist").alias("v"))
    labels = shared_neighbor_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("u").cast("int").alias("user_id"), F.col("label").cast("int").alias("component_id"), "component_size")


def artist_transition_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Artist PageRank over ``source_dir``'s log."""
    return artist_transition_rank_rows(tables.listen_events(spark, source_dir))


def listener_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listener communities of ``source_dir``'s log."""
    return listener_component_rows(tables.listen_events(spark, source_dir))
