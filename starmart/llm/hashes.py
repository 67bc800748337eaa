"""64-bit hashes of words and word sequences as arrays, and bitmaps of marked hashes.

A hash here only decides what is looked at more closely: equal keys have equal hashes, so nothing
is missed, and different keys with one hash are told apart later.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of a bitmap: 16 MB however many keys it marks. The more it marks, the less it rules out.
BITS = 1 << 27
# Bits held by one row that ``bitmap_construct_agg`` builds.
ROW_BITS = 4096 * 8
# A key marks two bits, taken from different parts of its hash.
SHIFTS = (0, 29)
ODD = 0x9E3779B97F4A7C15
INVERSE = pow(ODD, -1, 1 << 64)


def mixed(keys: np.ndarray) -> np.ndarray:
    """``keys`` (uint64) with every bit depending on all bits."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        keys = (keys ^ (keys >> np.uint64(33))) * np.uint64(factor)
    return keys ^ (keys >> np.uint64(33))


def numbered(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word, equal for equal words, and the hash that belongs to each number."""
    coded = pa.array(words, pa.binary()).dictionary_encode()
    known = coded.dictionary.to_pylist()
    return (coded.indices.to_numpy().astype("i8"),
            np.fromiter(map(xxhash.xxh64_intdigest, known), "u8", len(known)))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` consecutive entries of ``words`` (uint64 hashes)."""
    if len(words) < length:
        return np.zeros(0, "u8")
    powers = lambda base: np.multiply.accumulate(
        np.append(np.uint64(1), np.full(len(words) - 1, base, "u8")))
    sums = np.append(np.uint64(0), np.add.accumulate(words * powers(ODD)))
    runs = sums[length:] - sums[:-length]
    return mixed(runs * powers(INVERSE)[:len(runs)])


def least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def marked(keys: DataFrame) -> np.ndarray:
    """A bitmap of the hashes in the column ``key`` (long), built by the tasks; the driver receives
    at most :data:`BITS` bits."""
    bit = lambda shift: F.shiftrightunsigned("key", shift).bitwiseAND(F.lit(BITS - 1)) + 1
    bits = keys.select(F.explode(F.array(*map(bit, SHIFTS))).alias("bit"))
    rows = bits.groupBy(F.bitmap_bucket_number("bit").alias("row")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    bitmap = np.zeros((BITS // ROW_BITS, ROW_BITS // 8), "u1")
    for row, held in rows.collect():
        bitmap[row - 1] = np.frombuffer(held, "u1")
    return bitmap.reshape(-1)


def is_marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each of ``keys`` (uint64) may have been marked; False is certain."""
    found = np.ones(len(keys), bool)
    for shift in SHIFTS:
        bit = (keys >> np.uint64(shift)) & np.uint64(BITS - 1)
        found &= (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype("u1") & 1).astype(bool)
    return found


def as_long(keys: np.ndarray) -> np.ndarray:
    """Unsigned hashes as the signed numbers that Spark stores."""
    return keys.view("i8")
