"""The items with the highest inner product for each user, without scoring every pair.

Items are ordered by length and cut into shards. The longest items give each user a score that
``k`` unseen items reach, and a shard none of whose items can reach it is never compared with that
user. The remaining pairs of a user and a shard are spread over tasks in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.dense_index import dense_index
from starmart.operators.topk import top_k
from starmart.session import stored

ITEMS_PER_SHARD = 4096
USERS_PER_TILE = 32_768
# Users scored at a time, so that their scores take at most 16 MB.
USER_ROWS = 512
# Bounds are lowered by this share, far more than the rounding of a score.
SLACK = 1e-6


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype("f8")


def unseen_scores(users: np.ndarray, items: np.ndarray, seen: pa.Array) -> np.ndarray:
    """Scores of all pairs; minus infinity for the places that ``seen`` lists for a user."""
    table = (users @ items.T).astype("f4")
    for row, places in zip(table, seen):
        if places.is_valid:
            row[places.values.to_numpy()] = -np.inf
    return table


def kth_highest(table: np.ndarray, k: int) -> np.ndarray:
    if table.shape[1] < k:
        return np.full(len(table), -np.inf)
    return np.partition(table, table.shape[1] - k, axis=1)[:, table.shape[1] - k]


def best_unseen(users: DataFrame, items: DataFrame, seen: DataFrame, k: int,
                per_shard: int = ITEMS_PER_SHARD, per_tile: int = USERS_PER_TILE) -> DataFrame:
    """For each user the ``k`` items of highest inner product that ``seen`` does not pair with it.

    ``users`` and ``items`` hold ``id, features``, with ids unique and features of one length;
    ``seen`` holds ``user_id, item``. Returns ``user_id, item, score, rank``, rank from 1, ties to
    the smaller item.
    """
    length = F.aggregate("features", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    placed = stored(dense_index(items.select((-length).alias("order"), "id", "features"),
                                ["order", "id"], "n").select(
        F.floor(F.col("n") / per_shard).cast("int").alias("shard"),
        (F.col("n") % per_shard).cast("int").alias("place"), F.col("id").alias("item"),
        "features"), "items")
    first = placed.where("shard = 0").orderBy("place").select("features").toArrow()
    if not first.num_rows:
        return users.sparkSession.createDataFrame(
            [], "user_id int, item int, score double, rank int")
    width = len(first["features"][0])
    longest = matrix(first["features"], width)
    # One row per shard: the largest and smallest value of each component.
    limits = placed.groupBy("shard").agg(*[F.array(*[
        f(F.col("features")[i]) for i in range(width)]).alias(name)
        for name, f in (("high", F.max), ("low", F.min))]).orderBy("shard").toArrow()
    high, low = matrix(limits["high"], width), matrix(limits["low"], width)

    known = stored(seen.join(placed.select("item", "shard", "place"), "item").groupBy(
        "user_id", "shard").agg(F.collect_set("place").alias("seen")), "seen")

    def shards_to_search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, USER_ROWS):
                part = batch.slice(start, USER_ROWS)
                vectors = matrix(part["features"], width)
                least = kth_highest(unseen_scores(vectors, longest, part["seen"]), k).astype("f8")
                least -= np.where(np.isfinite(least), np.abs(least) * SLACK, 0)
                reach = np.maximum(vectors, 0) @ high.T + np.minimum(vectors, 0) @ low.T
                user, shard = np.nonzero(reach >= least[:, None])
                yield pa.RecordBatch.from_arrays(
                    [part["user_id"].take(pa.array(user)), part["features"].take(pa.array(user)),
                     pa.array(shard, pa.int32())], names=["user_id", "features", "shard"])

    asking = users.select(F.col("id").alias("user_id"), "features").join(
        known.where("shard = 0").select("user_id", "seen"), "user_id", "left")
    pairs = stored(asking.mapInArrow(
        shards_to_search, "user_id int, features array<float>, shard int"), "searches")
    # A shard that many users search is repeated for every tile of them.
    tiles = pairs.groupBy("shard").agg(
        F.ceil(F.count(F.lit(1)) / per_tile).cast("int").alias("tiles"))
    left = pairs.join(known, ["user_id", "shard"], "left").join(F.broadcast(tiles), "shard").select(
        "shard", F.pmod(F.xxhash64("user_id"), F.col("tiles")).cast("int").alias("tile"),
        "user_id", "features", "seen")
    right = placed.join(F.broadcast(tiles), "shard").select(
        "shard", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"), "place", "item",
        "features")

    def best_of_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        right, left = right.sort_by("place"), left.combine_chunks()
        ids, vectors = right["item"].to_numpy(), matrix(right["features"], width)
        users, found = left["user_id"].to_numpy(), []
        for start in range(0, len(users), USER_ROWS):
            part = left.slice(start, USER_ROWS)
            table = unseen_scores(matrix(part["features"], width), vectors, part["seen"])
            user, place = np.nonzero((table >= kth_highest(table, k)[:, None]) & (table > -np.inf))
            score = table[user, place]
            order = np.lexsort((ids[place], -score, user))
            user, place, score = user[order], place[order], score[order]
            # The position of each row among those of its user.
            kept = np.arange(len(user)) - np.searchsorted(user, user) < k
            found.append((users[start + user[kept]], ids[place[kept]], score[kept].astype("f8")))
        return pa.table([np.concatenate(c) for c in zip(*found)] if found else [
            np.zeros(0, t) for t in ("i4", "i4", "f8")], names=["user_id", "item", "score"])

    lists = left.groupBy("shard", "tile").cogroup(right.groupBy("shard", "tile")).applyInArrow(
        best_of_tile, "user_id int, item int, score double")
    return top_k(lists, k, [F.desc("score"), F.col("item")], ["user_id"])
