"""Session settings and shared-storage folders used by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and partition counts at run
# time from measured sizes, splits skewed join partitions (one hit song can carry a large share
# of all plays), and turns a join into a broadcast only when the measured side is below the
# broadcast threshold. ANSI mode makes bad casts fail instead of silently turning into NULL.
# Parquet aggregate pushdown can answer counts of stored rows from file footers. Streaming
# de-duplication state lives in RocksDB, off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.bucketing.enabled": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "starmart", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster, leave ``master`` unset so that spark-submit decides, and pass
    ``spark.checkpoint.dir`` pointing at shared storage.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs use it to cut lineage (``DataFrame.checkpoint``) and, below it, for the tables a run
    writes when the caller gives no location. The setting is read from the session; a missing
    setting is an error rather than a silent fallback to a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder on shared storage")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below :func:`shared_dir` for one run's tables."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once below :func:`shared_dir` and read back.

    Cuts lineage like ``DataFrame.checkpoint`` but computes ``df`` a single time, stores only
    compressed columns, and lets later steps read just the columns they use. The folder stays
    until the shared scratch space is expired.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
