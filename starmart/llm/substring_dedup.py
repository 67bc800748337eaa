"""Removing passages that already stand in another document.

A window is a fixed number of consecutive words. Two passes over the texts find those that more
than one document holds:

1. Each slice of texts is sketched: how many of its documents hold each cell, a cell being the
   smallest hash among the short word runs of a window. Neighbouring windows mostly share it, so a
   sketch is small. The added-up sketches never count too low, since documents that share a window
   share its cell.
2. Windows whose cell counts two documents or more are grouped exactly, by 128-bit digest of their
   words. Each slice first settles what it can by itself and passes on one row per window, so a
   passage copied into very many documents stays a small group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.batches import map_rows, slices
from starmart.llm.hashes import (
    as_long,
    is_marked,
    least_of_each,
    marked,
    numbered,
    sequence_hashes,
)

WINDOW = 50
# Text whose words are Python objects at the same time, in bytes.
PIECE_BYTES = 2 << 20
# Windows whose digests are Python objects at the same time.
DIGESTS_AT_ONCE = 1 << 16


class Texts:
    """The words of a slice of documents in one row, and where each document's begin and end."""

    def __init__(self, batch: pa.RecordBatch):
        split = [(t or b"").split() for t in batch.column("text").cast(pa.binary()).to_pylist()]
        self.words = [w for words in split for w in words]
        self.ends = np.cumsum([len(words) for words in split], dtype="i8")
        self.starts = self.ends - [len(words) for words in split]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each window starts, the number of its document, and its cell."""
        ids, hashes = numbered(self.words)
        run = (length + 1) // 2
        cells = least_of_each(sequence_hashes(hashes[ids], run), length - run + 1)
        doc = np.repeat(np.arange(len(self.ends)), self.ends - self.starts)[:len(cells)]
        whole = np.flatnonzero(np.arange(len(cells)) + length <= self.ends[doc])
        return whole, doc[whole], cells[whole]


def sketch(length: int):
    """A function for :func:`map_rows`: how many documents of a slice hold each cell."""

    def count(batch: pa.RecordBatch) -> Iterator[dict]:
        _, doc, cells = Texts(batch).windows(length)
        new = np.ones(len(cells), bool)
        new[1:] = (cells[1:] != cells[:-1]) | (doc[1:] != doc[:-1])
        doc, cells = doc[new], cells[new]
        order = np.lexsort((doc, cells))
        doc, cells = doc[order], cells[order]
        new = np.ones(len(cells), bool)
        new[1:] = (cells[1:] != cells[:-1]) | (doc[1:] != doc[:-1])
        counts = pc.value_counts(pa.array(as_long(cells[new])))
        yield {"key": counts.field("values"), "n": counts.field("counts")}

    return count


def covering(starts: np.ndarray, length: int) -> np.ndarray:
    """Some of the windows at the sorted ``starts`` that cover the same words as all of them."""
    first = np.ones(len(starts), bool)
    first[1:] = np.diff(starts) != 1
    since = np.arange(len(starts)) - np.maximum.accumulate(
        np.where(first, np.arange(len(starts)), 0))
    return starts[(since % length == 0) | np.append(first[1:], True)]


def window_digests(words: list[bytes], starts: np.ndarray, length: int) -> np.ndarray:
    """The 128-bit digest of each window as a row of two numbers."""
    joined = b" ".join(words)
    offsets = np.zeros(len(words) + 1, "i8")
    np.cumsum(np.fromiter(map(len, words), "i8", len(words)) + 1, out=offsets[1:])
    digests = np.empty((len(starts), 2), "i8")
    for first in range(0, len(starts), DIGESTS_AT_ONCE):
        part = starts[first:first + DIGESTS_AT_ONCE]
        digests[first:first + len(part)] = np.frombuffer(b"".join([
            xxhash.xxh3_128_digest(joined[a:b]) for a, b in zip(
                offsets[part].tolist(), (offsets[part + length] - 1).tolist())]),
            "i8").reshape(-1, 2)
    return digests


def lists(values: np.ndarray, firsts: np.ndarray) -> pa.ListArray:
    """``values`` cut into lists that begin at the places ``firsts``."""
    return pa.ListArray.from_arrays(pa.array(np.append(firsts, len(values)), pa.int32()),
                                    pa.array(values, pa.int32()))


def repeated_windows(length: int, repeated_cells: np.ndarray, spark: SparkSession):
    """A function for :func:`map_rows` giving the windows of a slice that other documents may hold.

    Of the documents of the slice that hold a window, the one of the smallest id passes it on, under
    its digest, to be compared with other slices. For the others it is settled: their rows name
    the smaller id as ``first_id`` and need no comparison.
    """
    shared = spark.sparkContext.broadcast(repeated_cells)

    def find(batch: pa.RecordBatch) -> Iterator[dict]:
        names = [batch.column(c).to_numpy() for c in ("doc_id", "text_key")]
        batch = batch.take(pa.array(np.unique(names, axis=1, return_index=True)[1]))
        doc_ids, keys = (batch.column(c).to_numpy() for c in ("doc_id", "text_key"))
        found, first = [], 0
        for part in slices(batch, PIECE_BYTES):
            texts = Texts(part)
            starts, doc, cells = texts.windows(length)
            maybe = is_marked(shared.value, cells)
            starts, doc = starts[maybe], doc[maybe]
            found.append((starts - texts.starts[doc], doc + first,
                          window_digests(texts.words, starts, length)))
            first += part.num_rows
        place, doc, digests = map(np.concatenate, zip(*found))
        if not len(place):
            return

        order = np.lexsort((place, keys[doc], doc_ids[doc], digests[:, 0], digests[:, 1]))
        place, doc, digests = place[order], doc[order], digests[order]
        differs = lambda values: np.append(True, values[1:] != values[:-1])
        group = differs(digests[:, 0]) | differs(digests[:, 1])
        least = doc_ids[doc][np.maximum.accumulate(np.where(group, np.arange(len(doc)), 0))]
        settled = doc_ids[doc] > least

        # One row per window and document, as a text may hold a window several times.
        own = np.flatnonzero(~settled)
        new = (group | differs(doc))[own]
        rows = own[new]
        yield {"high": digests[rows, 0], "low": digests[rows, 1], "first_id": doc_ids[doc[rows]],
               "doc_id": doc_ids[doc[rows]], "text_key": keys[doc[rows]],
               "starts": lists(place[own], np.flatnonzero(new))}

        done = np.flatnonzero(settled)
        done = done[np.lexsort((place[done], doc[done]))]
        bounds = np.append(np.flatnonzero(differs(doc[done])), len(done)) if len(done) else []
        runs = [done[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        rows = np.array([run[0] for run in runs], "i8")
        yield {"high": keys[doc[rows]], "low": doc_ids[doc[rows]], "first_id": least[rows],
               "doc_id": doc_ids[doc[rows]], "text_key": keys[doc[rows]],
               "starts": [covering(place[run], length) for run in runs]}

    return find


def remover(length: int):
    """A function for :func:`map_rows` that takes the words of all windows at ``starts`` out of
    each text."""

    def remove(batch: pa.RecordBatch) -> Iterator[dict]:
        totals, removed, kept = [], [], []
        for text, starts in zip(batch.column("text").cast(pa.binary()).to_pylist(),
                                batch.column("starts")):
            words = (text or b"").split()
            totals.append(len(words))
            if starts.is_valid:
                change = np.zeros(len(words) + 1, "i8")
                places = starts.values.to_numpy()
                np.add.at(change, places, 1)
                np.add.at(change, places + length, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
            removed.append(totals[-1] - len(words))
            kept.append(b" ".join(words))
        yield {"doc": batch.column("doc"), "n_words": totals, "n_removed": removed,
               "kept": pa.array(kept, pa.binary()).cast(pa.string())}

    return remove


def without_repeated_passages(docs: DataFrame, length: int = WINDOW) -> DataFrame:
    """Every row of ``docs`` (``doc_id`` a whole number, ``text`` and any other columns) as the
    struct ``doc``, with ``n_words``, ``n_removed`` and ``kept``: its words joined by one blank,
    without those in a window of ``length`` words that a document of smaller ``doc_id`` holds too.

    Words are separated by ASCII white space and compared exactly. Null and empty texts have no
    words. Rows that share a ``doc_id`` are one document to each other and remove nothing from one
    another. A row without ``doc_id`` keeps all its words and removes none elsewhere.
    """
    spark = docs.sparkSession
    texts = docs.where(docs["doc_id"].isNotNull()).select(
        docs["doc_id"].cast("long").alias("doc_id"), docs["text"],
        F.xxhash64(docs["text"]).alias("text_key"))
    cells = map_rows(texts.select("text"), sketch(length), "key long, n long",
                     PIECE_BYTES).groupBy("key").agg(F.sum("n").alias("n"))
    repeated_cells = marked(cells.where(F.col("n") > 1))
    windows = map_rows(texts, repeated_windows(length, repeated_cells, spark),
                       "high long, low long, first_id long, doc_id long, text_key long, "
                       "starts array<int>")
    ordered = Window.partitionBy("high", "low").orderBy("first_id", "doc_id", "text_key")
    # Copies of a row that were read in different slices ask for the same window.
    same = (F.col("first_id") == F.col("doc_id")) & (
        F.lag("doc_id").over(ordered) == F.col("doc_id")) & (
        F.lag("text_key").over(ordered) == F.col("text_key"))
    repeated = windows.select(
        "doc_id", "text_key", "starts", F.first("first_id").over(ordered).alias("least"),
        F.coalesce(same, F.lit(False)).alias("copy")).where(
            (F.col("doc_id") > F.col("least")) & ~F.col("copy"))
    places = repeated.groupBy("doc_id", "text_key").agg(
        F.flatten(F.collect_list("starts")).alias("starts"))

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"],
                       F.xxhash64(docs["text"]).alias("text_key"),
                       F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"))
    schema = T.StructType([rows.schema["doc"], T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()),
                           T.StructField("kept", T.StringType())])
    return map_rows(rows.join(places, ["doc_id", "text_key"], "left").select(
        "text", "starts", "doc"), remover(length), schema)


def document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words each row of ``documents`` has and loses to repeated passages, and the digest
    of what it keeps."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_passages(docs).select(
        "doc.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
