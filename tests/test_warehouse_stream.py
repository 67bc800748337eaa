"""Two streams fill the warehouse as one batch run does, whatever arrives first and after a stop."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from starmart import schemas
from starmart.plans import warehouse
from starmart.plans.store import TableStore
from starmart.sources import tables
from starmart.streaming.etl import warehouse_stream
from tests.test_deliveries import STORED, stored_rows


@pytest.mark.parametrize("songs_first", [False, True])
def test_streams_end_with_the_tables_of_a_batch_run(spark, sf0001, scratch, songs_first):
    lines, songs = tables.event_lines(spark, sf0001), tables.catalog_files(spark, sf0001)
    paths = tables.event_paths(spark, sf0001)
    full = TableStore(spark, f"{scratch}/full")
    warehouse.run_etl_rows(full, lines, paths, songs, "all")

    class StoppingStore(TableStore):
        """Fails once, when the second table of the star is written."""
        stopped = False

        def write(self, table, *args, **kwargs):
            if table == "users" and not StoppingStore.stopped:
                StoppingStore.stopped = True
                raise OSError("made up for this test")
            return super().write(table, *args, **kwargs)

    folders = {"lines": lines, "songs": songs}
    arrivals = [(name, half) for half in (0, 1) for name in sorted(folders, reverse=songs_first)]
    for name in folders:  # both folders exist from the start
        folders[name].limit(0).write.parquet(f"{scratch}/{name}")
    start = lambda store: warehouse_stream(spark, f"{scratch}/lines", f"{scratch}/songs", paths,
                                           store, f"{scratch}/checkpoint").awaitTermination()
    ids = set()
    for name, half in arrivals:
        folders[name].where(f"abs(hash(*)) % 2 = {half}").write.mode("append").parquet(
            f"{scratch}/{name}")
        if not StoppingStore.stopped:
            with pytest.raises(StreamingQueryException):
                start(StoppingStore(spark, f"{scratch}/tables"))
        store = TableStore(spark, f"{scratch}/tables")
        start(store)
        now = {tuple(r) for r in store.read("songplays", schemas.SONGPLAYS).collect()}
        assert ids <= now
        ids = now
    for table in STORED:
        assert stored_rows(store, table) == stored_rows(full, table), table
    assert len({r[0] for r in ids}) == len(ids) > 0
