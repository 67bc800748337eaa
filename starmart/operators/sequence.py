"""Next and previous rows within an ordered group, without one task per group.

A ``lead``/``lag`` window partitioned by the group key sends a whole group to one task, so one
hot user or session holding a large share of the log would run in a single task. Here a group is
first cut into buckets of its ordering key (for example a user's hours): the window runs per
(group, bucket), and only the rows at bucket edges need a neighbour from another bucket. Those
come from a second, tiny window over one summary row per (group, bucket): its first and last row.
With buckets of an hour, that second window sees at most one row per hour per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbor(df: DataFrame, group: Sequence[str], order: Sequence[str],
                  values: Sequence[str], bucket: Column, direction: str = "next",
                  prefix: str | None = None) -> DataFrame:
    """Add ``<prefix><value>`` columns holding ``values`` of the following (``direction="next"``)
    or preceding (``"previous"``) row of the same group in ascending ``order``.

    ``bucket`` must be a function of the ordering that never decreases along it (for example the
    day of a timestamp, or ``item div 1000``), so that bucket order agrees with row order. The
    first/last row of a group gets NULLs and ``<prefix>exists`` is false there. Rows tied on the
    whole ordering are placed in an arbitrary but consistent order.
    """
    if direction not in ("next", "previous"):
        raise ValueError("direction is 'next' or 'previous'")
    prefix = prefix if prefix is not None else f"{direction}_"
    forward = direction == "next"
    order_cols = [F.col(c).asc_nulls_first() for c in order]
    b = df.withColumn("__bucket", bucket)
    inner = Window.partitionBy(*group, "__bucket").orderBy(*order_cols)
    shift = F.lead if forward else F.lag
    packed = F.struct(*[F.col(v) for v in values])
    b = b.withColumn("__near", shift(packed, 1).over(inner)).withColumn(
        "__edge", shift(F.lit(1), 1).over(inner).isNull())
    # One summary row per (group, bucket): the row a neighbouring bucket needs.
    key = F.struct(*[F.col(c) for c in order])
    edge_row = (F.min_by if forward else F.max_by)(packed, key)
    summary = b.groupBy(*group, "__bucket").agg(edge_row.alias("__edge_row"))
    across = Window.partitionBy(*group).orderBy("__bucket")
    keys = [*group, "__bucket"]
    summary = summary.select(*[F.col(c).alias(f"__s{i}") for i, c in enumerate(keys)],
                             shift("__edge_row", 1).over(across).alias("__other"))
    cond = [b[c].eqNullSafe(summary[f"__s{i}"]) for i, c in enumerate(keys)]
    joined = b.join(summary, cond, "left")
    near = F.when(F.col("__edge"), F.col("__other")).otherwise(F.col("__near"))
    out = joined.withColumn("__neighbor", near)
    cols = [F.col(c) for c in df.columns]
    cols += [F.col(f"__neighbor.{v}").alias(f"{prefix}{v}") for v in values]
    cols.append(F.col("__neighbor").isNotNull().alias(f"{prefix}exists"))
    return out.select(*cols)



def fill_forward(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str,
                 bucket: Column, out: str) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` at or before each row of its group in ascending
    ``order`` (NULL when there is none).

    As in :func:`with_neighbor`, the scan runs per (group, bucket); rows before the first
    non-NULL value of their bucket take the last non-NULL value of the earlier buckets, found by
    a second scan over one summary row per (group, bucket).
    """
    order_cols = [F.col(c).asc_nulls_first() for c in order]
    b = df.withColumn("__bucket", bucket)
    inner = (Window.partitionBy(*group, "__bucket").orderBy(*order_cols)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    b = b.withColumn("__inner", F.last(value, ignorenulls=True).over(inner))
    # Ordering key NULL where the value is NULL, so max_by only sees rows holding a value.
    key = F.when(F.col(value).isNotNull(), F.struct(*[F.col(c) for c in order]))
    summary = b.groupBy(*group, "__bucket").agg(F.max_by(F.col(value), key).alias("__last"))
    earlier = (Window.partitionBy(*group).orderBy("__bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    keys = [*group, "__bucket"]
    summary = summary.select(*[F.col(c).alias(f"__s{i}") for i, c in enumerate(keys)],
                             F.last("__last", ignorenulls=True).over(earlier).alias("__carry"))
    cond = [b[c].eqNullSafe(summary[f"__s{i}"]) for i, c in enumerate(keys)]
    joined = b.join(summary, cond, "left")
    result = F.coalesce(F.col("__inner"), F.col("__carry"))
    return joined.select(*[F.col(c) for c in df.columns], result.alias(out))
