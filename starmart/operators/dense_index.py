"""Gap-free row numbers in a global order, without funnelling rows through one task.

A window ``row_number()`` with no partition sorts everything in a single task. Instead the rows
are range-partitioned on the ordering (balanced by sampling), sorted inside each partition and
numbered there; a table with one count per partition (its size is the partition count, a bound
we choose) gives each partition its starting offset and is broadcast back.

The numbered partitions are checkpointed to the shared checkpoint folder before the offsets are
counted. Range boundaries come from sampling, so a recomputation after a lost executor could
otherwise place rows differently from the run that produced the counts; reading both from the
checkpoint makes the numbering stable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import shared_dir

# monotonically_increasing_id() puts the partition index in the upper 31 bits and the position
# inside the partition in the lower 33 bits.
_POSITION_BITS = 33


def _order_exprs(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def dense_index(df: DataFrame, order_by: Sequence[str | Column], id_col: str,
                start: int | Column = 0, num_partitions: int | None = None) -> DataFrame:
    """Prepend ``id_col`` numbering the rows ``start, start + 1, ...`` in ascending
    ``order_by`` (string entries name columns, ascending, NULLs first, strings in binary order).

    Rows that tie on every ordering column get consecutive numbers in an arbitrary order, so pass
    a full ordering (for example all columns of a distinct set) when the numbering must be
    reproducible. ``start`` may be a column expression over a one-row value, such as the
    largest id already stored plus one.
    """
    spark = df.sparkSession
    shared_dir(spark)  # fail early when no shared checkpoint folder is configured
    order = _order_exprs(order_by)
    # Without an explicit count, the range partitions follow spark.sql.shuffle.partitions and
    # adaptive execution may merge small ones (a small input is not cut into hundreds of files).
    ranged = (df.repartitionByRange(num_partitions, *order) if num_partitions
              else df.repartitionByRange(*order))
    tagged = (ranged.sortWithinPartitions(*order)
              .withColumn("__mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("__mid"), _POSITION_BITS)
    tagged = tagged.withColumn("__part", part).withColumn(
        "__pos", F.col("__mid") - F.shiftleft(F.col("__part"), _POSITION_BITS))
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0))
                            .alias("__offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = tagged.join(F.broadcast(offsets), "__part")
    return numbered.select(
        (start_col + F.col("__offset") + F.col("__pos")).cast("long").alias(id_col),
        *[F.col(c) for c in df.columns])
