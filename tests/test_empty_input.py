"""Every stage accepts empty inputs and returns empty (or zero-count) results."""

from __future__ import annotations

import os

import pytest

from starmart import schemas
from starmart.plans import audit, graph, quality, reports, star, warehouse
from starmart.plans.store import TableStore

CATALOG_FILES = schemas.struct([("path", "string"), ("body", "string"),
                                ("delivered_at", "timestamp_ntz")])
EVENT_PATHS = schemas.struct([("col_index", "int"), ("json_path", "string")])
SONG_CATALOG = schemas.struct([
    ("source_file", "string"), ("num_songs", "int"), ("artist_id", "string"),
    ("artist_latitude", "string"), ("artist_longitude", "string"),
    ("artist_location", "string"), ("artist_name", "string"), ("song_id", "string"),
    ("title", "string"), ("duration", "double"), ("year", "int")])


@pytest.fixture()
def empty_dir(spark, sf0001, scratch):
    folder = os.path.join(scratch, "empty")
    frames = {
        "listen_events": spark.createDataFrame([], schemas.LISTEN_EVENTS),
        "event_lines": spark.createDataFrame([], schemas.EVENT_LINES),
        "song_catalog": spark.createDataFrame([], SONG_CATALOG),
        "catalog_files": spark.createDataFrame([], CATALOG_FILES),
        # The path list is configuration, not data: keep the real one.
        "event_paths": spark.read.parquet(os.path.join(sf0001, "event_paths.parquet")),
    }
    for name, df in frames.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_builds_and_run_on_empty_input(spark, empty_dir, scratch):
    for build in (star.build_songplays, star.build_users, star.build_songs,
                  star.build_artists, star.build_time):
        assert build(spark, empty_dir).count() == 0
    counts = warehouse.run_etl_into(TableStore(spark, os.path.join(scratch, "wh")), spark,
                                    empty_dir, "r")
    assert all(n == 0 for _, n in counts)


@pytest.mark.parametrize("job", [
    reports.top_songs, reports.session_summary, reports.users_level_history,
    reports.song_transitions, quality.unmatched_plays, quality.fuzzy_title_matches,
    audit.audit_primary_keys,
    graph.artist_transition_rank, graph.listener_components,
])
def test_jobs_on_empty_input(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0
