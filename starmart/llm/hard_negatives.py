"""Hard negatives: rows of another class that are almost as similar to an anchor as its own class.

Similarity is the exact integer inner product, computed from tables instead of multiplications.
A vector travels as its bit planes: one bit of eight dimensions in each byte. For every group of
eight dimensions an anchor has a table of its 256 subset sums, so a byte looks up the
contribution of eight dimensions at once, and the planes are added up with shifts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.batches import map_rows
from starmart.llm.topk import quantized, usable
from starmart.session import stored

GROUP = 8
ANCHORS_PER_BLOCK = 2048
VECTORS_PER_SHARD, LEAST_PER_SHARD = 32_768, 1024
# Anchors and vectors scored at a time, so that the scores of a step stay in a processor's cache.
ANCHOR_ROWS, VECTOR_ROWS = 256, 2048
LONG = 2 ** 63


def whole(vectors: np.ndarray) -> np.ndarray:
    """Whole-numbered doubles as integers: 64-bit ones where they fit, else Python's."""
    if np.abs(vectors).max(initial=0) < 2 ** 62:
        return vectors.astype("i8")
    return np.array([[int(x) for x in row] for row in vectors], object).reshape(vectors.shape)


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Two's complement of whole numbers: ``planes[row, p, g]`` holds bit ``p`` of the eight
    dimensions of group ``g``. The last plane is the sign."""
    size = max((int(x).bit_length() for x in (vectors.max(initial=0), vectors.min(initial=0))),
               default=0) + 1
    planes = [np.packbits(((vectors >> p) & 1).astype("u1"), axis=1, bitorder="little")
              for p in range(size)]
    return np.stack(planes, axis=1)


def components(planes: np.ndarray) -> np.ndarray:
    """The whole numbers that :func:`bit_planes` took apart, with zeros up to a full group."""
    bits = np.unpackbits(planes, axis=2, bitorder="little")
    values = -bits[:, -1].astype("i8" if planes.shape[1] < 64 else object)
    for p in range(planes.shape[1] - 2, -1, -1):
        values = 2 * values + bits[:, p]
    return values


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """``sums[g, byte, anchor]``: what the dimensions of group ``g`` set in ``byte`` add up to."""
    groups = anchors.reshape(len(anchors), -1, GROUP).transpose(1, 2, 0)
    sums = np.zeros((len(groups), 1 << GROUP, len(anchors)), anchors.dtype)
    for j in range(GROUP):
        sums[:, 1 << j:2 << j] = sums[:, :1 << j] + groups[:, j, None]
    return sums


def scores(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products ``[vector, anchor]`` of anchors with vectors given by their bit planes."""
    largest = int(np.abs(anchors).max(initial=0)) * anchors.shape[1] << planes.shape[1]
    kind = "i4" if largest < 2 ** 31 else "i8" if largest < LONG else object
    sums = subset_sums(anchors.astype(kind))
    total = np.zeros((len(planes), len(anchors)), kind)
    for p in range(planes.shape[1] - 1, -1, -1):
        total *= 2
        add = np.subtract if p == planes.shape[1] - 1 else np.add
        for g in range(planes.shape[2]):
            add(total, sums[g].take(planes[:, p, g], axis=0), out=total)
    return total


def highest(values: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest values, ties to the earlier place."""
    if len(values) > k:
        least = np.partition(values, len(values) - k)[len(values) - k]
        above = np.flatnonzero(values > least)
        return np.append(above, np.flatnonzero(values == least)[:k - len(above)])
    return np.arange(len(values))


def packed_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """One row ``vec_id, label, dims, size, bits`` for each usable vector, stored."""
    rows = vectors.where(usable(F.col("embedding")) & F.col("label").isNotNull()
                         & F.col("vec_id").isNotNull() & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.struct(F.col("label").cast("long").alias("label"),
                 quantized(F.col("embedding"), scale).alias("v")).alias("row"))
    single = rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")

    def pack(batch: pa.RecordBatch) -> Iterator[dict]:
        dims = batch.column("v").value_lengths().to_numpy()
        for n in np.unique(dims):
            rows = batch.filter(pa.array(dims == n))
            planes = bit_planes(whole(rows.column("v").flatten().to_numpy().reshape(-1, n)))
            yield {"vec_id": rows.column("vec_id"), "label": rows.column("label"),
                   "dims": np.full(len(planes), n), "size": np.full(len(planes), planes.shape[1]),
                   "bits": [row.tobytes() for row in planes]}

    return stored(map_rows(single, pack, "vec_id long, label long, dims int, size int, bits binary"),
                  "bit-planes")


def planes_of(rows: pa.Table) -> np.ndarray:
    """The bit planes of rows of equal ``dims``, all with as many planes as the widest has."""
    sizes = rows.column("size").to_numpy()
    groups = -(-rows.column("dims")[0].as_py() // GROUP)
    planes = np.zeros((len(sizes), sizes.max(), groups), "u1")
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        bits = b"".join(rows.column("bits").take(pa.array(own)).to_pylist())
        planes[own, :size] = np.frombuffer(bits, "u1").reshape(len(own), size, groups)
        planes[own, size:] = planes[own, size - 1:size]  # repeating the sign keeps the value
    return planes


def compared(anchors: pa.Table, vectors: pa.Table, same_label: bool
             ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each row of ``anchors``: its place, and ids (ascending) and scores of the vectors of its
    own label, or of all others."""
    for dims in np.intersect1d(anchors.column("dims"), vectors.column("dims")):
        held = vectors.filter(pa.array(vectors.column("dims").to_numpy() == dims)).sort_by("vec_id")
        asked = np.flatnonzero(anchors.column("dims").to_numpy() == dims)
        ids, labels = held.column("vec_id").to_numpy(), held.column("label").to_numpy()
        planes, own_labels = planes_of(held), anchors.column("label").to_numpy()[asked]
        for label in np.unique(own_labels):
            fit = np.flatnonzero((labels == label) == same_label)
            places = asked[own_labels == label]
            values = components(planes_of(anchors.take(pa.array(places))))
            for start in range(0, len(places), ANCHOR_ROWS):
                part = slice(start, start + ANCHOR_ROWS)
                table = [scores(values[part], planes[fit[i:i + VECTOR_ROWS]])
                         for i in range(0, len(fit), VECTOR_ROWS)]
                if table:
                    for place, row in zip(places[part], np.concatenate(table).T):
                        yield place, ids[fit], row


def tiled(anchors: DataFrame, vectors: DataFrame, tile, schema: str) -> DataFrame:
    """``tile(anchors, vectors)`` for every block of anchors and every shard of vectors."""
    blocks = -(-anchors.count() // ANCHORS_PER_BLOCK) or 1
    n, tasks = vectors.count(), int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(1, -(-n // VECTORS_PER_SHARD), min(tasks, n // LEAST_PER_SHARD))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # New names keep the two sides apart where one was made from the other.
    left = anchors.select(*[F.col(c).alias(c) for c in anchors.columns],
                          part(blocks).alias("block"), every(shards).alias("shard"))
    right = vectors.select("*", part(shards).alias("shard"), every(blocks).alias("block"))
    return left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard")).applyInArrow(
        lambda a, v: tile(a, v) if a.num_rows and v.num_rows else empty(schema), schema)


def empty(schema: str) -> pa.Table:
    return pa.table({c.split()[0]: pa.array([], pa.int64()) for c in schema.split(", ")})


def gathered(found: list[tuple], schema: str) -> pa.Table:
    """Tuples of equally long columns as one table; scores beyond 64 bits are held at the limit."""
    if not found:
        return empty(schema)
    columns = [np.concatenate(c) for c in zip(*found)]
    return pa.table([(np.clip(c, -LONG, LONG - 1) if c.dtype == object else c).astype("i8")
                     for c in columns],
                    names=[c.split()[0] for c in schema.split(", ")])


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: int = 256) -> DataFrame:
    """For each anchor (rows of ``vectors`` where the condition ``is_anchor`` on ``vec_id`` holds) and
    each of its ``positives`` most similar rows of the same ``label``: the ``negatives`` most similar
    rows of other labels that score no higher than the positive and at least ``least_percent`` of it.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. Scores are
    inner products of the components of ``embedding`` times ``scale``, rounded down; ties go to the
    smaller id. Rows without id or label, null and empty vectors and those with null or non-finite
    components take no part; vectors of other lengths are not compared. Of rows that repeat an id,
    the one of the smallest label, then the smallest vector, counts.
    """
    packed = packed_vectors(vectors.select("vec_id", "label", "embedding"), scale)
    anchors = packed.where(is_anchor)
    pair = "anchor_id long, positive_id long, positive_score long"

    def nearest(asked: pa.Table, held: pa.Table) -> pa.Table:
        own, found = asked.column("vec_id").to_numpy(), []
        for place, ids, row in compared(asked, held, same_label=True):
            others = np.flatnonzero(ids != own[place])
            best = others[highest(row[others], positives)]
            found.append((np.full(len(best), own[place]), ids[best], row[best]))
        return gathered(found, pair)

    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    close = stored(tiled(anchors, packed, nearest, pair).withColumn(
        "place", F.row_number().over(by_score)).where(F.col("place") <= positives), "positives")
    asking = anchors.join(close.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "vec_id")
    triple = f"{pair}, negative_id long, negative_score long"

    def almost(asked: pa.Table, held: pa.Table) -> pa.Table:
        own, wanted, found = asked.column("vec_id").to_numpy(), asked.column("positives"), []
        for place, ids, row in compared(asked, held, same_label=False):
            for positive in wanted[place].as_py():
                score = positive["positive_score"]
                least = -(-least_percent * score // 100)
                fit = np.flatnonzero((row <= score) & (row >= least))
                best = fit[highest(row[fit], negatives)]
                same = lambda x: np.full(len(best), x)
                found.append((same(own[place]), same(positive["positive_id"]), same(score),
                              ids[best], row[best]))
        return gathered(found, triple)

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(
        F.desc("negative_score"), "negative_id")
    return tiled(asking, packed, almost, triple).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", "negative_id",
                                           "positive_score", "negative_score")
