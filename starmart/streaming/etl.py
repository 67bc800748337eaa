"""The whole warehouse kept current from two streams: log lines and song files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart import schemas
from starmart.plans.incremental import update_warehouse
from starmart.plans.store import TableStore
from starmart.streaming.events import batch_id, read_landing, start_stream


def warehouse_stream(spark: SparkSession, lines_landing: str, songs_landing: str,
                     paths: DataFrame, store: TableStore, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Load arriving log lines and song files into the seven warehouse tables of ``store``.

    Both folders feed one query, so that one checkpoint tells what a micro-batch took from each and
    the store has a single writer. A micro-batch is a late delivery: its plays are matched with all
    songs so far and its songs with all earlier plays, however long ago they arrived. After a stop it
    runs again under the same name and completes the tables it had not committed. ``songplay_id``
    never changes once assigned. Rejected lines and files are quarantined with their reasons.
    """
    def on_batch(batch: DataFrame, epoch: int) -> None:
        lines, songs = [batch.where(F.col(c).isNotNull()).select(f"{c}.*")
                        for c in ("log_line", "song_file")]
        update_warehouse(store, lines, paths, songs, batch_id(epoch))

    sources = [read_landing(spark, landing, schema, max_files_per_trigger).select(
        F.struct("*").alias(name)) for name, landing, schema in (
            ("log_line", lines_landing, schemas.EVENT_LINES),
            ("song_file", songs_landing, schemas.CATALOG_FILES))]
    both = sources[0].unionByName(sources[1], allowMissingColumns=True)
    return start_stream(both, on_batch, checkpoint, "warehouse")
