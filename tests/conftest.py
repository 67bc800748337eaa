"""Shared fixtures: one local Spark session, the test-table folders and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from starmart.session import RECOMMENDED_CONF

INPUT_TABLES = ["listen_events", "event_lines", "song_catalog", "catalog_files", "event_paths"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("starmart-tests")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", "8")
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf0001():
    return table_dir("sf0.001")


@pytest.fixture(scope="session")
def sf001():
    return table_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return table_dir("odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="starmart-test-")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per input table of ``source_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v)
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}") if v != v.to_integral_value() else int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _coarse(v):
    if isinstance(v, float):
        return f"{v:.4g}"
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def norm_rows(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: repr(_coarse(r)))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got: list[tuple], expected: list[tuple]) -> bool:
    return len(got) == len(expected) and all(_close(g, e) for g, e in zip(got, expected))


def assert_same_rows(spark_df, con, sql: str, columns: list[str] | None = None) -> int:
    """The Spark result and the DuckDB result of ``sql`` hold the same multiset of rows."""
    rel = con.sql(sql)
    if columns is not None:
        assert list(rel.columns) == columns
        assert spark_df.columns == columns
    else:
        assert spark_df.columns == list(rel.columns), (spark_df.columns, rel.columns)
    expected = norm_rows(rel.fetchall())
    got = norm_rows(spark_df.collect())
    if not same_rows(got, expected):
        missing = [r for r in expected if r not in got][:5]
        extra = [r for r in got if r not in expected][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}")
    return len(got)
