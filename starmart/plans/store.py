"""A folder of Parquet tables written in committed batches, never deleting anything.

Each write of a table goes to a fresh folder, ``<root>/<table>/batch=<id>/attempt=<uuid>/``, and
becomes visible only when a row naming that folder is appended to the commit log
``<root>/_commits/``. A batch that a stopped job left half-written is therefore never read: the
rerun writes a new attempt and commits that one. Replacing data is a commit too: an
``overwrite`` batch hides every earlier batch of its table, and a ``replace`` batch of a
partitioned table hides the earlier rows of the partitions it names. Old files stay where they
are; nothing in the store is removed. This gives every table write all-or-nothing semantics and
lets a job ask whether a given write already happened, which restartable runs and streams need.

The commit log holds one small row per table write, so it grows with the number of runs, not
with the data. A store has one writer at a time (a scheduled run, or one stream); readers may
run alongside it.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.schemas import struct

_COMMIT_SCHEMA = struct([
    ("table_name", "string"), ("batch_id", "string"), ("mode", "string"),
    ("n_rows", "bigint"), ("seq", "bigint"), ("committed_at", "timestamp_ntz"),
    ("path", "string"), ("partition_by", "string"), ("replaces", "string"),
    ("schema_json", "string"),
])

_MODES = ("append", "overwrite", "replace")


class TableStore:
    """Committed-batch Parquet tables below ``root`` (a shared, Hadoop-compatible folder)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: list[dict] | None = None

    def batch_path(self, table: str, batch_id: str) -> str:
        """Folder holding the write attempts of one batch."""
        return f"{self.root}/{table}/batch={batch_id}"

    def commits(self, table: str | None = None) -> list[dict]:
        """Commit-log rows (of one table), oldest first.

        The log is read once per store object and kept up to date by its own writes; a new
        object sees commits made by other jobs.
        """
        if self._log is None:
            self._log = self._read_log()
        return [r for r in self._log if table is None or r["table_name"] == table]

    def _read_log(self) -> list[dict]:
        try:
            log = self.spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.root}/_commits")
            rows = [r.asDict() for r in log.collect()]
        except Exception as err:  # a store nobody has written to yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return []
            raise
        return sorted(rows, key=lambda r: (r["seq"], r["committed_at"]))

    def is_committed(self, table: str, batch_id: str) -> bool:
        return self.committed_rows(table, batch_id) is not None

    def committed_rows(self, table: str, batch_id: str) -> int | None:
        for r in self.commits(table):
            if r["batch_id"] == batch_id:
                return r["n_rows"]
        return None

    def write(self, table: str, df: DataFrame, batch_id: str, mode: str = "append",
              cluster_by: tuple[str, ...] = (), partition_by: tuple[str, ...] = (),
              replaces: tuple[str, ...] = ()) -> int:
        """Write ``df`` as batch ``batch_id`` of ``table`` and commit it; returns its row count.

        ``mode="overwrite"`` makes this batch hide every earlier batch of the table;
        ``mode="replace"`` (with ``partition_by`` one column) hides the earlier rows whose
        partition value is in ``replaces`` (values as text), whether or not this batch holds
        rows for them. ``cluster_by`` sorts rows inside each file so that Parquet min/max
        statistics let filtered reads skip row groups; ``partition_by`` lays the batch out in
        ``column=value`` folders. Writing an already committed batch id again is a no-op that
        returns the stored count.
        """
        if mode not in _MODES:
            raise ValueError(f"mode is one of {_MODES}")
        if mode == "replace" and len(partition_by) != 1:
            raise ValueError("a replacing write names one partition column")
        done = self.committed_rows(table, batch_id)
        if done is not None:
            return done
        path = f"{self.batch_path(table, batch_id)}/attempt={uuid.uuid4().hex}"
        if cluster_by:
            df = df.sortWithinPartitions(*cluster_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        # Counting the written batch reads only Parquet footers; the schema is given so that a
        # batch without rows (no data files) counts as zero.
        n_rows = self.spark.read.schema(df.schema).parquet(path).count()
        row = {"table_name": table, "batch_id": batch_id, "mode": mode, "n_rows": n_rows,
               "seq": len(self.commits()),
               "committed_at": dt.datetime.now(dt.UTC).replace(tzinfo=None), "path": path,
               "partition_by": ",".join(partition_by), "replaces": json.dumps(list(replaces)),
               "schema_json": df.schema.json()}
        entry = self.spark.range(1).select(
            *[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in _COMMIT_SCHEMA.fields])
        entry.write.mode("append").parquet(f"{self.root}/_commits")
        self._log = [*self.commits(), row]
        return n_rows

    def _visible(self, table: str, exclude: tuple[str, ...]) -> list[dict]:
        batches = [r for r in self.commits(table) if r["batch_id"] not in exclude]
        start = max((i for i, r in enumerate(batches) if r["mode"] == "overwrite"), default=0)
        return batches[start:]

    def read(self, table: str, schema: StructType, exclude: tuple[str, ...] = ()
             ) -> DataFrame:
        """The committed rows of ``table`` (leaving out the batch ids in ``exclude``): batches
        from its latest overwrite onward, minus rows of partitions replaced later."""
        batches = self._visible(table, exclude)
        if not batches:
            return self.spark.createDataFrame([], schema)
        layered = any(r["partition_by"] for r in batches)
        if not layered:
            return self.spark.read.schema(schema).parquet(*[r["path"] for r in batches])
        parts = []
        for i, r in enumerate(batches):
            df = self.spark.read.schema(schema).parquet(r["path"])
            later = [json.loads(b["replaces"]) for b in batches[i + 1:] if b["mode"] == "replace"]
            hidden = sorted({v for values in later for v in values})
            if hidden:
                column = next(b["partition_by"] for b in batches[i + 1:] if b["mode"] == "replace")
                df = df.where(~F.coalesce(
                    F.col(column).cast("string").isin(hidden), F.lit(False)))
            parts.append(df.select(*schema.names))
        return reduce(DataFrame.unionByName, parts)

    def read_batch(self, table: str, batch_id: str, schema: StructType) -> DataFrame:
        """The rows of one committed batch."""
        for r in self.commits(table):
            if r["batch_id"] == batch_id:
                return self.spark.read.schema(schema).parquet(r["path"])
        raise KeyError(f"{table} has no committed batch {batch_id}")

    def count(self, table: str) -> int:
        batches = self._visible(table, ())
        if any(r["mode"] == "replace" for r in batches):
            schema = StructType.fromJson(json.loads(batches[-1]["schema_json"]))
            return self.read(table, schema).count()
        return sum(r["n_rows"] for r in batches)
