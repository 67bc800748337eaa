"""SimHash near-duplicates, found by meeting in the middle.

Two fingerprints that differ in at most ``2 * h`` bits have a common variant within ``h`` flipped
bits of each. Every distinct fingerprint therefore emits all its variants within ``h`` bits;
after a shuffle on the variant, all fingerprints that met there are within ``2 * h`` bits of each
other, and linking each to the smallest of them loses no connection.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.batches import map_rows
from starmart.operators.graph import connected_components
from starmart.session import stored

BITS = 64
SEED = 42
# Shingles whose hash bits are counted at a time.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number: a bit is set if it is set in
    over half of the shingles' hashes. Words are lower-cased (A-Z) and separated by ASCII white
    space; a text of fewer words is one shingle, and one without words has the fingerprint 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), "i8", len(words))
    starts = np.cumsum(lengths + 1) - lengths - 1
    last = max(1, len(words) - shingle_words + 1)
    ends = (starts + lengths)[-last:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends)),
                         ">u8", last)
    counts = sum(np.unpackbits(hashes[i:i + BLOCK].view("u1").reshape(-1, 8), axis=1)
                 .sum(axis=0, dtype="i8") for i in range(0, last, BLOCK))
    return int.from_bytes(np.packbits(2 * counts > last).tobytes(), signed=True)


def fingerprinted(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Every row of ``docs`` as the struct ``doc`` with its ``fingerprint`` and a number, stored."""

    def add(batch: pa.RecordBatch) -> Iterator[dict]:
        doc = batch.column("doc")
        yield {"fingerprint": [fingerprint(t, shingle_words)
                               for t in batch.column("text").to_pylist()], "doc": doc}

    schema = T.StructType([T.StructField("fingerprint", T.LongType()),
                           T.StructField("doc", docs.schema)])
    rows = docs.select(docs["text"], F.struct(*docs.columns).alias("doc"))
    return stored(map_rows(rows, add, schema).withColumn(
        "row", F.monotonically_increasing_id()), "simhash")


def fingerprint_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connected components of 64-bit numbers linked at ``max_distance`` (even) or fewer differing
    bits: ``node, component`` for each distinct value of the column ``fingerprint``."""
    if max_distance % 2 or max_distance < 0:
        raise ValueError("the largest distance must be even: each side flips half of its bits")
    distinct = fingerprints.select("fingerprint").distinct()
    masks = [sum(1 << b for b in bits) for n in range(max_distance // 2 + 1)
             for bits in combinations(range(BITS), n)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    variants = distinct.select("fingerprint", F.explode(F.array(
        *[F.col("fingerprint").bitwiseXOR(F.lit(m).cast("long")) for m in signed])).alias("variant"))
    met = variants.withColumn("hub", F.min("fingerprint").over(Window.partitionBy("variant")))
    differing = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("hub")))
    links = met.where((F.col("fingerprint") != F.col("hub")) & (differing <= max_distance))
    components = connected_components(links.select(
        F.col("fingerprint").alias("src"), F.col("hub").alias("dst")))
    return distinct.join(components, distinct["fingerprint"] == components["node"], "left").select(
        F.col("fingerprint").alias("node"),
        F.coalesce("component", "fingerprint").alias("component"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
                          ) -> DataFrame:
    """Groups rows of ``docs`` (``doc_id``, ``text`` and any other columns) whose fingerprints are
    linked, directly or through others, at ``max_distance`` or fewer differing bits.

    Returns every row as the struct ``doc`` with its ``fingerprint`` and ``component_id``, the
    smallest ``doc_id`` of its group. Null and empty texts share the fingerprint 0 and are linked
    like any other; repeated rows stay, all in one group.
    """
    rows = fingerprinted(docs, shingle_words)
    return rows.join(group_names(rows, max_distance), "fingerprint").select(
        "doc", "fingerprint", "component_id")


def group_names(rows: DataFrame, max_distance: int) -> DataFrame:
    """``component`` and ``component_id`` for each distinct fingerprint of :func:`fingerprinted` rows."""
    components = fingerprint_components(rows, max_distance)
    smallest = rows.groupBy("fingerprint").agg(F.min("doc.doc_id").alias("doc_id"))
    named = smallest.join(components, smallest["fingerprint"] == components["node"])
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(names, "component").select("fingerprint", "component", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
                            ) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one of the smallest id, all
    columns as they were. Of rows that repeat that id one stays; a row without an id stays only
    if its group has none with an id."""
    rows = fingerprinted(docs, shingle_words)
    rank = F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "row")
    best = rows.groupBy("fingerprint").agg(F.min(rank).alias("rank"))
    first = best.join(group_names(rows, max_distance), "fingerprint").groupBy(
        "component").agg(F.min("rank")["row"].alias("row"))
    return rows.join(first, "row", "left_semi").select("doc.*")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``documents``: three-word shingles,
    linked at two or fewer differing bits."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    unsigned = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return near_duplicate_groups(docs).select(
        F.col("doc.doc_id").alias("doc_id"), unsigned.alias("fingerprint"), "component_id")
