"""Star-schema builds, warehouse jobs, audits and reports."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference SQL stored beside the job code as ``<name>.sql``.

    The files state in plain SQL, over views named after the source tables, what a job returns;
    the tests run them in DuckDB and compare.
    """
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
