"""Iterative graph algorithms as DataFrame joins and aggregations.

Each iteration is one join of the (fixed) edge table with the current node values and one
aggregation per node, so a hub node (a hit artist) is summed map-side before the shuffle. The
edge table is partitioned once and checkpointed, and the node values are checkpointed every
iteration: that keeps the plan from growing with the iteration count and lets a lost executor
recompute one iteration instead of the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import stored

# Up to so many nodes, every task gets all ranks in each round (about 100 MB) and no edge moves.
SHARED_NODES = 1_000_000


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             max_iter: int = 1000) -> DataFrame:
    """PageRank of ``nodes`` (column ``node``) over weighted ``edges`` (``src, dst, w``).

    ``r(v) = (1 - d)/N + d * (sum over u->v of r(u) w(u,v) / W(u) + D/N)`` where ``W(u)`` is
    the out-weight of ``u`` and ``D`` the rank held by nodes without out-edges. Iterates from
    the uniform vector until the L1 change is at most ``tol``, and raises an error if that takes
    more than ``max_iter`` rounds. Returns ``node, rank``, ranks
    summing to 1.

    Up to :data:`SHARED_NODES` nodes the edges are kept by their end and the ranks are broadcast to
    them, so a round shuffles one row per node. With more, each round shuffles what the edges carry.
    """
    spark = edges.sparkSession
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    shared = n <= SHARED_NODES
    share = (F.col("w") / F.col("out_weight")).alias("p")
    links = (edges.join(out_w, "src").select("src", "dst", share)
             .repartition(parts, "dst" if shared else "src").checkpoint())
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    ranks = (nodes.select("node").distinct().join(has_out, "node", "left")
             .select("node", F.col("has_out").isNotNull().alias("has_out"),
                     F.lit(1.0 / n).alias("rank"))
             .repartition(parts, "node").checkpoint())
    for _ in range(max_iter):
        dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
        base = (1 - damping) / n + damping * dangling / n
        held = ranks.select(F.col("node").alias("src"), "rank")
        contrib = (links.join(F.broadcast(held) if shared else held, "src")
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
        new = (ranks.join(contrib.withColumnRenamed("dst", "node"), "node", "left")
               .select("node", "has_out", "rank",
                       (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("next")))
        new = new.checkpoint()
        delta = new.agg(F.sum(F.abs(F.col("next") - F.col("rank")))).first()[0]
        ranks = new.select("node", "has_out", F.col("next").alias("rank"))
        if delta <= tol:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still moved by {delta} after {max_iter} rounds")


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph: ``edges`` (``src, dst``, both long) become
    one row ``node, component`` per node, where ``component`` is the smallest node reachable.

    Alternates two steps until nothing changes: link every larger neighbour of a node to the
    smallest node around it, then link a node's smaller neighbours to the smallest of them.
    The number of rounds grows with the logarithm of the graph, not with its diameter. Minima
    are combined map-side and no step gathers a node's neighbours, so a hub is never one
    task's work. Self-loops keep their node; edges with a NULL end are left out.
    """
    whole = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    oriented = whole.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    links = stored(oriented.distinct(), "components")
    nodes = links.select(F.col("u").alias("node")).union(links.select("v")).distinct()
    links = links.where(F.col("u") != F.col("v"))
    before = None
    while (state := _fingerprint(links)) != before:
        before = state
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select(
            "u", F.least("u", "m").alias("m"))
        large = both.where(F.col("v") > F.col("u")).join(smallest, "u").select(
            F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(nearest, "u").where(F.col("v") != F.col("m")).select(
            F.col("v").alias("u"), F.col("m").alias("v"))
        links = stored(small.union(nearest).distinct(), "components")
    return nodes.join(links.select(F.col("u").alias("node"), "v"), "node", "left").select(
        "node", F.coalesce("v", "node").alias("component"))


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links: their number and a sum of their hashes."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(
        F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def shared_neighbor_components(edges: DataFrame) -> DataFrame:
    """Components of the left nodes ``u`` (long) of a bipartite graph ``u, v``: each left node
    gets the smallest left node reachable from it. Returns ``u, label``.

    Every left node is linked to the smallest one that shares a right node with it, which keeps
    one link per edge instead of one per pair of left nodes.
    """
    links = edges.select("u", "v").distinct()
    hubs = links.groupBy("v").agg(F.min("u").alias("hub"))
    pairs = links.join(hubs, "v").select(F.col("u").alias("src"), F.col("hub").alias("dst"))
    return connected_components(pairs).select(
        F.col("node").alias("u"), F.col("component").alias("label"))
