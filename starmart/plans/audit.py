"""Key audits of the star schema.

The warehouse declares primary and foreign keys but never enforces them, and the builds keep
repeats on purpose (a user at two levels is two rows). These jobs report where the declared
keys do not hold. Both count per key value first, so a value held by a large share of rows
reaches the join or the filter as one pre-aggregated row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import star
from starmart.schemas import FOREIGN_KEYS, PRIMARY_KEYS


def key_text(c: Column, data_type: str) -> Column:
    """A key value as text: integers in decimal, times as ``yyyy-MM-dd HH:mm:ss``."""
    return c.cast("string")


def _type_of(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Per star table and key value that is NULL or held by more than one row: its row count."""
    parts = []
    for table, key in PRIMARY_KEYS.items():
        df = tables[table]
        counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
        bad = counts.where(F.col(key).isNull() | (F.col("n_rows") > 1))
        parts.append(bad.select(F.lit(table).alias("table_name"),
                                key_text(F.col(key), _type_of(df, key)).alias("key_value"),
                                "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def foreign_key_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Per declared reference and non-NULL child value without an equal parent value: the
    child rows holding it."""
    parts = []
    for child, column, parent, parent_key in FOREIGN_KEYS:
        c = tables[child]
        values = (c.where(F.col(column).isNotNull()).groupBy(column)
                  .agg(F.count(F.lit(1)).alias("n_rows")))
        keys = tables[parent].select(F.col(parent_key).alias("__parent")).distinct()
        orphans = values.join(keys, values[column] == keys["__parent"], "left_anti")
        parts.append(orphans.select(F.lit(child).alias("table_name"),
                                    F.lit(column).alias("column_name"),
                                    key_text(F.col(column), _type_of(c, column)).alias("value"),
                                    "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def star_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The five star tables built from the stored log and catalog of ``source_dir``."""
    events, songs = star.staging_from_tables(spark, source_dir)
    return {
        "songplays": star.songplays_rows(events, songs),
        "users": star.users_rows(events),
        "songs": star.songs_rows(songs),
        "artists": star.artists_rows(songs),
        "time": star.time_rows(events),
    }


def audit_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary-key violations of the star tables built from ``source_dir``."""
    return primary_key_violations(star_tables(spark, source_dir))


def audit_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign-key orphans of the star tables built from ``source_dir``."""
    return foreign_key_orphans(star_tables(spark, source_dir))
