"""Rewriting stored tables so that lookups read few files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart import schemas
from starmart.operators.layout import file_numbers
from starmart.plans import star
from starmart.plans.store import TableStore
from starmart.session import new_output_dir


def compact_songplays_into(store: TableStore, schema: StructType = schemas.SONGPLAYS_BY_DAY,
                           n_files: int = 64) -> DataFrame:
    """Rewrite the ``songplays`` of ``store`` as up to ``n_files`` equally large files, each covering
    a range of users and a range of times. Rows and ids stay as they are; the small files are hidden.

    Returns ``file_no, n_rows`` and the smallest and largest user and time of each file, which are
    what a reader compares a lookup with.
    """
    numbered = file_numbers(store.read("songplays", schema), "user_id", "start_time",
                            "songplay_id", n_files)
    # One folder, and so one file, for each number.
    store.write("songplays", numbered.repartition("file_no"), f"compacted-{len(store.commits())}",
                mode="overwrite", partition_by=("file_no",))
    stored = store.read("songplays", StructType.fromDDL(
        "user_id int, start_time timestamp_ntz, file_no int"))
    ends = [f(c).alias(f"{name}_{c}") for c in ("user_id", "start_time")
            for name, f in (("min", F.min), ("max", F.max))]
    return stored.groupBy("file_no").agg(F.count(F.lit(1)).alias("n_rows"), *ends)


def compact_songplays(spark: SparkSession, source_dir: str, n_files: int = 64) -> DataFrame:
    """Store the fact of ``source_dir`` the way daily appends leave it, with files of their own for
    each day, and compact it."""
    store = TableStore(spark, new_output_dir(spark, "compaction"))
    daily = star.build_songplays(spark, source_dir).withColumn("start_date", F.to_date("start_time"))
    store.write("songplays", daily, "daily", partition_by=("start_date",))
    return compact_songplays_into(store, n_files=n_files)
