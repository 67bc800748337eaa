"""Command-line jobs, for ``spark-submit`` or ``python -m starmart.cli``.

    spark-submit --py-files starmart.zip starmart/cli.py reset --warehouse s3a://bucket/wh
    spark-submit --py-files starmart.zip starmart/cli.py etl --source s3a://bucket/music \\
        --warehouse s3a://bucket/wh --run-id 2027-01-10
    spark-submit --py-files starmart.zip starmart/cli.py etl-folders --logs s3a://bucket/log_data \\
        --songs s3a://bucket/song_data --paths s3a://bucket/log_paths.json \\
        --warehouse s3a://bucket/wh --run-id 2027-01-10
    spark-submit --py-files starmart.zip starmart/cli.py layout --source s3a://bucket/music \\
        --database music --location s3a://bucket/star

    spark-submit --py-files starmart.zip starmart/cli.py report --name top_songs \\
        --source s3a://bucket/music --out s3a://bucket/reports/top_songs

``reset`` empties the warehouse tables, ``etl`` loads staging and fills the star tables (rerun
with the same ``--run-id`` to resume a stopped run), ``etl-folders`` does so from folders of raw
JSON files, ``create`` adds missing warehouse tables and leaves existing ones alone, ``layout`` stores the star tables with the
declared bucketing and sort order in a catalog database; each prints one line per table with its
row count. ``report`` writes one report (any function of ``starmart.plans.reports``,
``quality``, ``approx`` or ``audit`` taking a session and a source folder) as Parquet to
``--out``, which must not exist yet, and prints its row count.
"""

from __future__ import annotations

import argparse
import sys

from starmart.plans import approx, audit, quality, reports, star, warehouse
from starmart.plans.store import TableStore
from starmart.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    reset = sub.add_parser("reset", help="empty the warehouse tables")
    reset.add_argument("--warehouse", required=True, help="table store folder")
    etl = sub.add_parser("etl", help="load staging and fill the star tables")
    etl.add_argument("--source", required=True, help="folder of the input tables")
    etl.add_argument("--warehouse", required=True, help="table store folder")
    etl.add_argument("--run-id", required=True, help="id of this run; reuse it to resume")
    folders = sub.add_parser("etl-folders", help="the same from folders of raw JSON files")
    folders.add_argument("--logs", required=True, help="folder of the log files, at any depth")
    folders.add_argument("--songs", required=True, help="folder of the song files, at any depth")
    folders.add_argument("--paths", required=True, help="file listing the columns' JSON paths")
    folders.add_argument("--warehouse", required=True, help="table store folder")
    folders.add_argument("--run-id", required=True, help="id of this run; reuse it to resume")
    create = sub.add_parser("create", help="create missing warehouse tables")
    create.add_argument("--warehouse", required=True, help="table store folder")
    layout = sub.add_parser("layout", help="store the star tables with the declared layout")
    layout.add_argument("--source", required=True, help="folder of the input tables")
    layout.add_argument("--database", required=True, help="catalog database to create")
    layout.add_argument("--location", required=True, help="folder of the database")
    layout.add_argument("--buckets", type=int, default=None, help="buckets for user_id")
    report = sub.add_parser("report", help="write one report as Parquet")
    report.add_argument("--name", required=True, help="report name, such as top_songs")
    report.add_argument("--source", required=True, help="folder of the input tables")
    report.add_argument("--out", required=True, help="output folder (replaced)")
    return parser


def _report_job(name: str):
    for module in (reports, quality, approx, audit):
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and not name.endswith("_rows"):
            return job
    raise SystemExit(f"unknown report: {name}")


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session("starmart-" + args.command)
    if args.command == "reset":
        rows = [(t, 0) for t in warehouse.reset_store(TableStore(spark, args.warehouse))]
    elif args.command == "etl":
        store = TableStore(spark, args.warehouse)
        rows = warehouse.run_etl_into(store, spark, args.source, args.run_id)
    elif args.command == "etl-folders":
        store = TableStore(spark, args.warehouse)
        rows = [row[:2] for row in warehouse.run_etl_from_folders(
            store, spark, args.logs, args.songs, args.paths, args.run_id)]
    elif args.command == "create":
        made = warehouse.create_missing_tables(TableStore(spark, args.warehouse))
        rows = [(table, n) for table, _, _, n in made]
    elif args.command == "report":
        job = _report_job(args.name)
        job(spark, args.source).write.mode("errorifexists").parquet(args.out)
        rows = [(args.name, spark.read.parquet(args.out).count())]
    else:
        events, songs = star.staging_from_tables(spark, args.source)
        rows = warehouse.store_star_layout_into(spark, args.database, args.location, events,
                                                songs, args.buckets)
    for table, n in rows:
        print(f"{table}\t{n}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
