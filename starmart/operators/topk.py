"""Ranked top-k lists, overall or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order_by: Sequence[Column], partition_by: Sequence[str] = (),
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order_by`` order and number them 1..k.

    Without groups this is a global top-k: Spark plans it as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition, never a full sort in one task. With groups, the
    ranking window runs per group after a shuffle on the group keys; callers pass pre-aggregated
    counts, so each group holds one row per distinct item, not raw events.
    """
    if not partition_by:
        ranked = df.orderBy(*order_by).limit(k)
        w = Window.orderBy(*order_by)
        return ranked.withColumn(rank_col, F.row_number().over(w).cast("int"))
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(
        F.col(rank_col) <= k)
