"""Exact de-duplication of texts by Grace hashing.

Rows are first written out with a digest of their text, copies within one batch collapsed to a
single entry. Entries are then partitioned by leading bits of the digest, more bits at a time,
until every bucket's distinct texts fit one hash table, which compares complete texts. The
table's verdict comes back to the rows by entry, so a text copied into a third of all rows
reaches its table once per batch and its rows stay spread over the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.batches import map_rows, per_task, slices
from starmart.session import stored

SPACES = b" \t\n\v\f\r"
# Distinct text held by one hash table at a time.
TABLE_BYTES = 64 << 20
# Digest bits added whenever some bucket is too large; the first 31 bits can be used.
BITS_PER_LEVEL, MOST_BITS = 4, 31
ROWS_PER_TASK = 1 << 33


def normalized(text: str | None) -> bytes:
    """What must be identical in equal texts: UTF-8 without ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").translate(None, SPACES)


def _collapsed(docs: DataFrame) -> DataFrame:
    """Every row as ``doc`` with a row number, the digest of its text and the entry it shares
    with its batch's copies; ``lead``, set on each entry's first row, sums the entry up."""

    @per_task
    def collapser():
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() * ROWS_PER_TASK

        def collapse(batch: pa.RecordBatch) -> Iterator[dict]:
            nonlocal first
            ids, texts = (batch.column("doc").field(c).to_pylist() for c in ("doc_id", "text"))
            entries: dict[bytes, dict] = {}
            entry, digests, leads = [], [], [None] * len(ids)
            for row, (doc_id, text) in enumerate(zip(ids, texts), first):
                content, length = normalized(text), len(text or "")
                if content not in entries:
                    lead = {"n_rows": 0, "n_chars": -1, "best_id": None, "best_row": None}
                    leads[row - first] = lead
                    entries[content] = {"row": row, "lead": lead,
                                        "digest": hashlib.sha256(content).digest()}
                known = entries[content]
                entry.append(known["row"])
                digests.append(known["digest"])
                _keep_better(known["lead"], 1, length, doc_id, row)
            yield {"row": np.arange(first, first + len(ids)), "entry": entry,
                   "digest": digests, "lead": leads, "doc": batch.column("doc")}
            first += len(ids)
        return collapse

    lead = T.StructType([T.StructField(c, T.LongType()) for c in
                         ("n_rows", "n_chars", "best_id", "best_row")])
    schema = T.StructType([
        T.StructField("row", T.LongType()), T.StructField("entry", T.LongType()),
        T.StructField("digest", T.BinaryType()), T.StructField("lead", lead),
        T.StructField("doc", docs.schema)])
    return map_rows(docs.select(F.struct(*docs.columns).alias("doc")), collapser, schema)


def _keep_better(lead: dict, n_rows: int, n_chars: int, doc_id: int | None, row: int) -> None:
    """Counts rows into ``lead`` and keeps the longest text, then the smallest id, then row."""
    rank = lambda chars, i, r: (-chars, i is None, i or 0, r)
    if rank(n_chars, doc_id, row) < rank(lead["n_chars"], lead["best_id"], lead["best_row"]):
        lead |= {"n_chars": n_chars, "best_id": doc_id, "best_row": row}
    lead["n_rows"] += n_rows


def _buckets(entries: DataFrame) -> DataFrame:
    """``entries`` with a ``bucket`` of leading digest bits: enough of them to occupy every task,
    and then more until each bucket's distinct texts fit a table."""
    bits = F.conv(F.substring(F.hex("digest"), 1, 8), 16, 10).cast("long")
    tasks = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    depth = min(MOST_BITS, (4 * tasks).bit_length())
    texts = entries.select(bits.alias("bits"), F.octet_length("text").alias("size"), "digest")
    distinct = texts.groupBy("digest", "bits").agg(F.max("size").alias("size"))
    while depth < MOST_BITS:
        bucket = F.shiftright("bits", 32 - depth)
        held = distinct.groupBy(bucket).agg(F.sum("size").alias("held")).agg(F.max("held"))
        if (held.first()[0] or 0) <= TABLE_BYTES:
            break
        depth = min(MOST_BITS, depth + BITS_PER_LEVEL)
    return entries.withColumn("bucket", F.shiftright(bits, 32 - depth))


def _verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads entries bucket by bucket into a hash table of complete texts; the table is emptied
    after each bucket."""
    table: dict[bytes, dict] = {}
    seen: list[tuple[int, dict]] = []
    current = None

    def verdicts() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "entry": pa.array([e for e, _ in seen], pa.int64()),
            **{name: pa.array([lead[c] for _, lead in seen], pa.int64()) for name, c in
               (("keep_id", "best_id"), ("keep_row", "best_row"), ("group_size", "n_rows"))}})

    for batch in batches:
        for part in slices(batch):
            for row in part.to_pylist():
                if row["bucket"] != current:
                    if seen:
                        yield verdicts()
                    table, seen, current = {}, [], row["bucket"]
                lead = table.setdefault(normalized(row["text"]), {
                    "n_rows": 0, "n_chars": -1, "best_id": None, "best_row": None})
                _keep_better(lead, row["n_rows"], row["n_chars"], row["best_id"],
                             row["best_row"])
                seen.append((row["entry"], lead))
    if seen:
        yield verdicts()


def exact_groups(docs: DataFrame) -> DataFrame:
    """Groups rows of ``docs`` (``doc_id``, ``text`` and any other columns) whose texts are equal
    without ASCII white space; a null text is empty.

    Returns every row as the struct ``doc`` with ``keep_id`` (the ``doc_id`` of the group's row
    that stays: the longest original text, then the smallest id), ``group_size``, ``kept`` and
    ``digest`` (SHA-256 of the compared text). Exactly one row of each group is kept, also where
    rows repeat whole or share an id.
    """
    rows = stored(_collapsed(docs), "exact-groups")
    entries = rows.where(F.col("lead").isNotNull()).select(
        "entry", "digest", F.col("doc.text").alias("text"), "lead.*")
    dealt = _buckets(entries).drop("digest").repartition("bucket").sortWithinPartitions("bucket")
    verdicts = dealt.mapInArrow(
        _verdicts, "entry long, keep_id long, keep_row long, group_size long")
    return rows.join(verdicts, "entry").select(
        "doc", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        "digest")


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were."""
    return exact_groups(docs).where("kept").select("doc.*")


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every row of ``documents`` the copy that stays in its place."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return exact_groups(docs).select(
        F.col("doc.doc_id").alias("doc_id"), "keep_id", "group_size", "kept",
        F.lower(F.hex("digest")).alias("text_sha256"))
