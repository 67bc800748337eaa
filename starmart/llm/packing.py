"""Packing tokenized documents into training sequences of balanced attention cost.

Each block of documents is packed where it was read, without a shuffle. Attention within a piece
of ``n`` tokens costs about ``n + n * n / length``; pieces are dealt in descending order to the
sequence of the lowest cost so far that still has room for them, and what fits nowhere whole is
cut to fill the gaps. The sequences of a block are sized to hold exactly its tokens: full ones
and, for the remainder, shorter ones whose lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starmart.llm.batches import map_rows, per_task, texts
from starmart.llm.bpe import load_spec, vocabulary_path, worker_codec

PIECE = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
         "sequence_id long, offset long")
END_OF_DOCUMENT = 1
# Sequence numbers of a task start at its partition number times this.
SEQUENCES_PER_TASK = 1 << 33


def pack_lengths(lengths: list[int], capacity: int) -> tuple[list[tuple[int, ...]], int]:
    """Pieces ``(document, start, length, sequence, offset)`` that place every token of documents
    of the given lengths, and the number of sequences. ``capacity`` is a power of two."""
    pieces, rest, n = [], [], 0
    for doc, length in enumerate(lengths):
        whole = length - length % capacity
        for start in range(0, whole, capacity):
            pieces.append((doc, start, capacity, n, 0))
            n += 1
        if length > whole:
            rest.append((length - whole, doc, whole))
    total = sum(r[0] for r in rest)
    room = [capacity] * (total // capacity)
    room += [1 << b for b in reversed(range(capacity.bit_length() - 1)) if total % capacity >> b & 1]
    size = list(room)
    open_sequences = [(0.0, s) for s in range(len(room))]
    # Too short for the piece at hand, by room: they open again for shorter pieces.
    too_short: list[tuple[int, float, int]] = []
    cut = []

    def place(doc: int, start: int, length: int, s: int) -> None:
        pieces.append((doc, start, length, n + s, size[s] - room[s]))
        room[s] -= length

    for length, doc, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        while too_short and -too_short[0][0] >= length:
            heapq.heappush(open_sequences, heapq.heappop(too_short)[1:])
        while open_sequences and room[open_sequences[0][1]] < length:
            cost, s = heapq.heappop(open_sequences)
            heapq.heappush(too_short, (-room[s], cost, s))
        if open_sequences:
            cost, s = open_sequences[0]
            place(doc, start, length, s)
            heapq.heapreplace(open_sequences, (cost + length + length * length / capacity, s))
        else:
            cut.append((length, doc, start))
    gaps = sorted((s for s in range(len(room)) if room[s]), key=lambda s: room[s])
    for length, doc, start in cut:
        while length:
            s = gaps[-1]
            part = min(length, room[s])
            place(doc, start, part, s)
            start, length = start + part, length - part
            if not room[s]:
                gaps.pop()
    return pieces, n + len(room)


def pack_documents(docs: DataFrame, spec: str, capacity: int = 2048) -> DataFrame:
    """Tokenizes ``docs`` (``doc_id, text``; a null text is empty), ends each document with the
    end-of-document id and packs all ids into sequences of at most ``capacity`` tokens.

    One row per piece: its document, where it starts there, its length, the CRC-32 of its ids
    (little-endian unsigned 32 bit), the document's number of tokens, its sequence and its place
    in the sequence. Sequences are filled without gaps. Rows that repeat a ``doc_id`` are packed
    as documents of their own. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    end = np.uint32(END_OF_DOCUMENT).tobytes()

    @per_task
    def packer():
        from pyspark import TaskContext

        codec = worker_codec(shared.value)
        first = TaskContext.get().partitionId() * SEQUENCES_PER_TASK

        def pack(batch: pa.RecordBatch) -> Iterator[dict]:
            nonlocal first
            doc_ids = batch.column("doc_id").to_pylist()
            ids = [codec.encode(t) + end for t in texts(batch)]
            lengths = [len(x) // 4 for x in ids]
            pieces, n = pack_lengths(lengths, capacity)
            doc, start, length, sequence, offset = np.array(pieces, "i8").T
            yield {
                "doc_id": [doc_ids[d] for d in doc], "start": start, "length": length,
                "ids_crc32": [zlib.crc32(ids[d][4 * a:4 * (a + k)]) for d, a, k, _, _ in pieces],
                "doc_tokens": np.array(lengths, "i8")[doc], "sequence_id": sequence + first,
                "offset": offset}
            first += n
        return pack

    return map_rows(docs.select("doc_id", "text"), packer, PIECE)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ``documents`` of ``source_dir`` packed into sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"),
                          load_spec(vocabulary_path()))
