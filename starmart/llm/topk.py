"""Exact top-k search by integer inner product, in tiles.

Queries are cut into blocks and vectors into shards of bounded size; each pair of a block and a
shard is one tile: a matrix product and a partial selection of every query's best. The tiles'
short lists are then merged like a tree, a fixed number of shards at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUERIES_PER_BLOCK = 4096
# A shard takes 16 MB at 64 components. Small tables are cut further, to occupy every task.
VECTORS_PER_SHARD, LEAST_PER_SHARD = 32_768, 1024
# Query rows multiplied at a time, so that a tile's scores take at most 128 MB.
QUERY_ROWS = 512
MERGED_AT_ONCE = 16
# Sums of products below this are exact in double precision.
EXACT = 2.0 ** 53
LONG = 2 ** 63


def quantized(vector: Column, scale: int) -> Column:
    """Each component as the largest whole number not above ``scale`` times it."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(
        F.abs(x.cast("double")) < float("inf"), F.lit(False))), F.lit(False))


def scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows; those beyond 64 bits are held at the limit."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if largest < EXACT:
        return (queries @ vectors.T).astype("i8")
    whole = [np.array([[int(x) for x in row] for row in m], object).reshape(m.shape)
             for m in (queries, vectors)]
    return np.clip(whole[0] @ whole[1].T, -LONG, LONG - 1).astype("i8")


def best_of_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray,
                 vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query, vector, score)`` of each query's ``k`` highest scores other than with itself,
    ties to the smaller vector id."""
    order = np.argsort(ids, kind="stable")
    ids, vectors, found = ids[order], vectors[order], []
    for start in range(0, len(queries), QUERY_ROWS):
        own = query_ids[start:start + QUERY_ROWS]
        table = scores(queries[start:start + QUERY_ROWS], vectors)
        for query, row in zip(own, table):
            others = np.flatnonzero(ids != query)
            row = row[others]
            if len(row) > k:
                least = np.partition(row, len(row) - k)[len(row) - k]
                above = np.flatnonzero(row > least)
                picked = np.append(above, np.flatnonzero(row == least)[:k - len(above)])
            else:
                picked = np.arange(len(row))
            found.append((np.full(len(picked), query), ids[others[picked]], row[picked]))
    return tuple(np.concatenate(c) for c in zip(*found))


def by_length(rows: pa.Table) -> tuple[dict[int, tuple[np.ndarray, np.ndarray]], int]:
    """Ids and a matrix of the vectors of each length, and the shard the rows belong to."""
    if not rows.num_rows:
        return {}, 0
    ids, vectors = rows.column("id").to_numpy(), rows.column("v").combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    return {int(n): (ids[lengths == n], vectors.filter(pa.array(lengths == n)).flatten()
                     .to_numpy(zero_copy_only=False).reshape(-1, n))
            for n in np.unique(lengths[lengths > 0])}, rows.column("shard")[0].as_py()


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``vectors`` (both ``vec_id, embedding``) with
    the highest inner product of their components times ``scale``, rounded down.

    Returns ``query_id, rank, vec_id, score``, rank from 1. A vector is not compared with itself
    (the same id) nor with vectors of another length; null vectors and those with null or
    non-finite components take no part. Rows of ``vectors`` that repeat an id are all compared; an id
    that ``queries`` repeats is one query, with the smallest of its vectors.
    """
    ready = lambda df: df.where(usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("id"),
        quantized(F.col("embedding"), scale).alias("v")).where(F.col("id").isNotNull())
    asked = ready(queries).groupBy("id").agg(F.min("v").alias("v"))
    all_vectors = ready(vectors)
    blocks = -(-queries.count() // QUERIES_PER_BLOCK) or 1
    n, tasks = vectors.count(), int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(1, -(-n // VECTORS_PER_SHARD), min(tasks, n // LEAST_PER_SHARD))
    part = lambda n: F.pmod(F.xxhash64("id", "v"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.select(part(blocks).alias("block"), every(shards).alias("shard"), "id", "v")
    right = all_vectors.select(every(blocks).alias("block"), part(shards).alias("shard"), "id", "v")

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        (asked, shard), (held, _) = by_length(left), by_length(right)
        found = [best_of_tile(*asked[n], *held[n], k) for n in asked.keys() & held.keys()]
        found += [(np.zeros(0, "i8"),) * 3]
        columns = [np.concatenate(c).astype("i8") for c in zip(*found)]
        return pa.table([*columns, np.full(len(columns[0]), shard, "i8")],
                        names=["query_id", "vec_id", "score", "shard"])

    lists = left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard")).applyInArrow(
        tile, "query_id long, vec_id long, score long, shard long")
    order = [F.desc("score"), F.asc("vec_id")]
    while shards > MERGED_AT_ONCE:
        shards = -(-shards // MERGED_AT_ONCE)
        merged = lists.withColumn("shard", F.floor(F.col("shard") / MERGED_AT_ONCE))
        best = Window.partitionBy("query_id", "shard").orderBy(*order)
        lists = merged.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    final = Window.partitionBy("query_id").orderBy(*order)
    ranked = lists.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten vectors of ``embeddings`` most similar to each whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet").select("vec_id", "embedding")
    return top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors)
