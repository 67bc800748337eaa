"""Comparing two warehouses row by row, as after a change of the jobs that fill them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from starmart import schemas
from starmart.plans.store import TableStore
from starmart.plans.warehouse import STAR_TABLES


def row_differences(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Rows that the two tables hold a different number of times, with all columns.

    ``n_missing`` is the number of copies only ``expected`` has and ``n_surplus`` that of copies only
    ``actual`` has; one of them is 0. NULLs are equal and text is compared exactly. Copies are
    added up before the shuffle, so a row repeated any number of times is no burden to one task.
    """
    columns = expected.columns
    signed = expected.withColumn("__n", F.lit(1)).union(
        actual.select(*columns).withColumn("__n", F.lit(-1)))
    n = F.col("__n")
    return signed.groupBy(*columns).agg(F.sum("__n").alias("__n")).where(n != 0).select(
        *columns, F.greatest(n, F.lit(0)).alias("n_missing"),
        F.greatest(-n, F.lit(0)).alias("n_surplus"))


def rows_that_may_differ(expected: DataFrame, actual: DataFrame) -> list[DataFrame]:
    """Both tables without most of the rows that they hold equally often.

    Only 128-bit digests of the rows are shuffled. Those that one table holds more often are marked
    in a bitmap of fixed size, and rows that are not marked are left out where they are read.
    """
    from starmart.llm.hashes import is_marked, marked

    # A hash passes over NULLs, so each column also says whether it is one.
    values = [part for c in expected.columns for part in (F.col(c), F.col(c).isNull())]
    digest = [F.xxhash64(F.lit(seed), *values) for seed in (1, 2)]
    signed = [side.select(digest[0].alias("key"), digest[1].alias("more"), F.lit(n).alias("n"))
              for side, n in ((expected, 1), (actual, -1))]
    changed = signed[0].union(signed[1]).groupBy("key", "more").agg(F.sum("n").alias("n")).where(
        "n != 0")
    bitmap = expected.sparkSession.sparkContext.broadcast(marked(changed))

    @F.pandas_udf("boolean")
    def may_differ(keys: pd.Series) -> pd.Series:
        return pd.Series(is_marked(bitmap.value, keys.to_numpy().astype(np.int64).view("u8")))

    return [side.where(may_differ(digest[0])) for side in (expected, actual)]


def count_differences(differences: DataFrame) -> tuple[int, int]:
    """Missing and surplus rows in all, copies included."""
    return tuple(differences.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in (
        "n_missing", "n_surplus")]).first())


def compare_stores(expected: TableStore, actual: TableStore, report: TableStore, run_id: str
                   ) -> list[tuple[str, int, int, int, int, int]]:
    """Compare the five star tables of two warehouses in all columns but ``songplay_id``, whose
    values depend on the order of arrival.

    The differing rows of each table are written to ``<table>_differences`` of ``report``. Returns
    for each table its name and the expected, actual, equal, missing and surplus rows.
    """
    out = []
    for table in STAR_TABLES:
        schema = schemas.TABLES[table]
        columns = [c for c in schema.names if c != "songplay_id"]
        sides = [store.read(table, schema).select(*columns) for store in (expected, actual)]
        name = f"{table}_differences"
        report.write(name, row_differences(*rows_that_may_differ(*sides)), run_id)
        written = StructType([schema[c] for c in columns]).add("n_missing", LongType()).add(
            "n_surplus", LongType())
        missing, surplus = count_differences(report.read_batch(name, run_id, written))
        n_expected, n_actual = expected.count(table), actual.count(table)
        out.append((table, n_expected, n_actual, n_expected - missing, missing, surplus))
    return out
