"""Exact nearest neighbours among items by the sets they belong to.

Two items are as similar as the number of sets holding both, divided by the number holding at
least one of them. Comparing all items of every set with each other grows with the square of the
set, so four things keep it small and spread out:

- Items held by exactly the same sets are one *kind* and are compared once. Most items of a long
  tail are in a single set, so a set of a thousand such items costs one comparison, not a million.
- A set with many kinds is cut into blocks, and each pair of blocks is a piece of work of its own.
- Common sets are counted map-side per pair of kinds, so an item in a large share of all sets
  reaches its reducer as one row per other kind and task.
- Pairs carry a number for each kind, and the tasks that form them follow the number of pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.topk import top_k
from starmart.session import stored

# Kinds of one set that are compared in one piece.
BLOCK = 500
# Pairs of kinds that one task forms and counts, few enough to be counted in memory.
PAIRS_PER_TASK = 500_000


def kinds(members: DataFrame, item: Sequence[str], held_by: str) -> DataFrame:
    """Each item with ``kind``: its number of sets and two hashes over them, equal exactly for items
    held by the same sets."""
    sets = [F.bit_xor(F.xxhash64(F.lit(seed), held_by)) for seed in (1, 2)]
    return members.groupBy(*item).agg(F.struct(
        F.count(F.lit(1)).alias("n"), sets[0].alias("a"), sets[1].alias("b")).alias("kind"))


def shared_sets(held: DataFrame, block: int = BLOCK) -> DataFrame:
    """For each two kinds in a common set (``held``: distinct ``held_by, id, n``) the number of sets
    holding both: ``id, n, other, other_n, n_shared``, in one direction only."""
    sizes = held.groupBy("held_by").agg(F.count(F.lit(1)).alias("size"))
    # The sets are small beside their pairs, so their own volume would ask for too few tasks.
    pairs = sizes.agg(F.sum(F.col("size") * (F.col("size") - 1) / 2)).first()[0] or 0
    tasks = 1 + int(pairs // PAIRS_PER_TASK)
    blocks = sizes.select("held_by", F.ceil(F.col("size") / block).cast("int").alias("blocks"))
    cut = held.join(blocks, "held_by").withColumn(
        "own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = cut.select("held_by", "id", "n", F.col("own").alias("i"), every.alias("j"))
    right = cut.select("held_by", F.col("id").alias("other"), F.col("n").alias("other_n"),
                       every.alias("i"), F.col("own").alias("j"))
    piece = ["held_by", "i", "j"]
    both = left.repartition(tasks, *piece).join(right.repartition(tasks, *piece), piece)
    return both.where(F.col("id") < F.col("other")).groupBy(
        "id", "n", "other", "other_n").agg(F.count(F.lit(1)).alias("n_shared"))


def nearest_by_sets(memberships: DataFrame, item: Sequence[str], held_by: str, k: int,
                    block: int = BLOCK) -> DataFrame:
    """The ``k`` items most similar to each item that share a set with it.

    ``memberships`` names the items (columns ``item``) and the sets holding them (``held_by``);
    repeated rows count once, and rows with a NULL in the item are left out. Returns the ``item``
    columns, ``rank`` from 1, ``other`` (a struct of the ``item`` columns), ``n_shared`` and
    ``similarity``, ties in ascending binary order of the other item.
    """
    known = memberships.dropna(subset=list(item)).where(F.col(held_by).isNotNull())
    members = stored(known.select(*item, F.col(held_by).alias("held_by")).distinct(), "memberships")
    alike = stored(kinds(members, item, "held_by").select(F.struct(*item).alias("item"), "kind"),
                   "items")
    numbered = stored(number_kinds(alike), "kinds")
    items = stored(alike.join(numbered.select("kind", "id"), "kind").select(
        "item", "id", F.col("kind.n").alias("n")), "numbered-items")
    held = stored(members.join(numbered.select("id", F.col("kind.n").alias("n"), "item.*"),
                               list(item)).select("held_by", "id", "n"), "held-kinds")

    one_way = shared_sets(held, block)
    similarity = F.col("n_shared") / (F.col("n") + F.col("other_n") - F.col("n_shared"))
    both_ways = one_way.withColumn("similarity", similarity).select(F.inline(F.array(
        F.struct("id", "other", "n_shared", "similarity"),
        F.struct(F.col("other").alias("id"), F.col("id").alias("other"), "n_shared", "similarity"))))
    # An item of a list has fewer than k before it, so its kind's first item has too: the k best
    # kinds, ties in the order of their first items, hold the whole list.
    near = top_k(both_ways, k, [F.desc("similarity"), F.col("other")], ["id"]).drop("rank")
    # The first k + 1 items stand for their kind in every list: one more than a list holds,
    # because an item is not its own neighbour.
    first = top_k(items, k + 1, [F.col("item")], ["id"])
    named = near.join(first.where(F.col("rank") <= k).select(
        F.col("id").alias("other"), F.col("item").alias("neighbour")), "other")
    others = top_k(named, k, [F.desc("similarity"), F.col("neighbour")], ["id"])
    entry = F.struct((-F.col("similarity")).alias("order"), F.col("neighbour").alias("other"),
                     "n_shared", "similarity")
    lists = others.groupBy("id").agg(F.collect_list(entry).alias("others"))
    same = F.struct(F.lit(-1.0).alias("order"), F.col("item").alias("other"),
                    F.col("n").alias("n_shared"), F.lit(1.0).alias("similarity"))
    own = first.groupBy("id").agg(F.collect_list(same).alias("own"))
    ready = own.join(lists, "id", "left").select("id", F.sort_array(F.concat(
        "own", F.coalesce("others", F.expr("filter(own, x -> false)")))).alias("near"))
    listed = items.join(ready, "id").select("item", F.slice(F.filter(
        "near", lambda x: x["other"] != F.col("item")), 1, k).alias("near"))
    return listed.select("item", F.posexplode("near").alias("place", "entry")).select(
        "item.*", (F.col("place") + 1).alias("rank"), "entry.other", "entry.n_shared",
        "entry.similarity")


def number_kinds(items: DataFrame) -> DataFrame:
    """Each kind of ``items`` (``item, kind``) with its first ``item`` and ``id``, a number that
    ascends in the order of the first items: ``id, kind, item``.

    Pairs of kinds are many times the kinds, so they carry this number and not the hashes. Store
    the result before using it twice, as another run may number differently."""
    first = items.groupBy("kind").agg(F.min("item").alias("item")).orderBy("item")
    return first.select(F.monotonically_increasing_id().alias("id"), "kind", "item")
