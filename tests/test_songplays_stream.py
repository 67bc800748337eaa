"""The stream that keeps the songplays fact current, on rows made up for the test."""

from __future__ import annotations

from starmart import schemas
from starmart.plans.store import TableStore
from starmart.streaming import events


def test_a_micro_batch_is_kept_while_its_rows_are_numbered(spark, scratch, monkeypatch):
    kept = []
    number = events.dense_index

    def watched(df, *args, **kwargs):
        kept.append(df.storageLevel.useMemory)
        return number(df, *args, **kwargs)

    monkeypatch.setattr(events, "dense_index", watched)
    play = {"page": "NextSong", "artist": "a", "song": "s", "ts": 1000, "user_id": "1",
            "session_id": 1, "level": "free"}
    log = spark.createDataFrame([tuple(play.get(c) for c in schemas.LISTEN_EVENTS.names)] * 2,
                                schemas.LISTEN_EVENTS)
    log.write.parquet(f"{scratch}/landing")
    catalog = spark.createDataFrame([("a", "s", "S1", "A1")],
                                    "artist_name string, title string, song_id string, artist_id string")
    store = TableStore(spark, f"{scratch}/tables")
    events.songplays_stream(spark, f"{scratch}/landing", catalog, store,
                            f"{scratch}/checkpoint").awaitTermination()
    assert kept and all(kept)
    assert [r["song_id"] for r in store.read("songplays", schemas.SONGPLAYS).collect()] == ["S1"]
