"""starmart: a Spark-native batch and streaming engine for a music-streaming star schema.

Raw JSON activity logs and song catalog files are loaded into typed staging tables, matched and
reshaped into one fact table (``songplays``) and four dimensions (``users``, ``songs``,
``artists``, ``time``), stored with a declared layout and audited for key integrity. Reports over
the activity log, data-quality checks, streaming variants of the loads and a few graph and
machine-learning jobs build on the same tables.

Subpackages:

- ``functions``: column expressions shared by every job (event time, calendar parts, text keys).
- ``sources``: JSON line and file loaders with quarantine of rejected input, raw-table readers.
- ``operators``: reusable DataFrame operators (event de-duplication, dense ordered ids, top-k,
  catalog matching, graph iterations).
- ``plans``: the star-schema builds, warehouse jobs and their committed-batch table store,
  audits, reports, graph and machine-learning jobs.
- ``streaming``: Structured Streaming versions of the loads and of the event-time reports.
- ``cli``: command-line jobs (reset, run, layout, report) for ``spark-submit``.
- ``session``: recommended settings and the shared folder named by ``spark.checkpoint.dir``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
