"""Churn model quality on held-out users, feature cut-off, and recommendation properties."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from starmart.plans import ml
from starmart.sources import tables


def test_churn_auc_on_held_out_users(spark, sf001):
    df = ml.churn_classifier(spark, sf001)
    rows = df.collect()
    assert len({r["user_id"] for r in rows}) == len(rows)
    assert all(0.0 <= r["churn_probability"] <= 1.0 for r in rows)
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability",
                                        labelCol="label").evaluate(
        df.withColumn("label", F.col("label").cast("double")))
    assert auc >= 0.75


def test_features_ignore_events_after_cancellation(spark):
    # Made-up log rows for the test: user 1 cancels, then shows more activity.
    cols = ("source_file string, artist string, auth string, first_name string, gender string, "
            "item_in_session int, last_name string, length double, level string, "
            "location string, method string, page string, registration double, "
            "session_id bigint, song string, status int, ts bigint, user_agent string, "
            "user_id string")

    def row(page, ts, uid="1"):
        return ("f", None, "Logged In", "A", "F", ts, "B", 200.0, "free", "L", "PUT", page,
                1.0e12, 5, None, 200, 1_000_000_000_000 + ts, "ua", uid)
    log = spark.createDataFrame(
        [row("NextSong", 1), row("Thumbs Down", 2), row("Cancel", 3),
         row("Cancellation Confirmation", 4), row("Thumbs Down", 5), row("Thumbs Down", 6),
         row("NextSong", 1, "2"), row("Home", 2, "2")], cols)
    feats = {r["uid"]: r for r in ml.churn_features(log).collect()}
    assert feats[1]["label"] == 1 and feats[2]["label"] == 0
    assert feats[1]["n_events"] == 2 and feats[1]["share_thumbs_down"] == 0.5


def test_recommendations_are_unplayed_and_ranked(spark, sf001):
    recs = ml.song_recommendations(spark, sf001)
    counts = ml.play_counts(tables.listen_events(spark, sf001), tables.song_catalog(spark, sf001))
    assert recs.join(counts, ["user_id", "song_id"]).count() == 0
    per_user = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"),
                                           F.max("rank").alias("m")).collect()
    assert per_user and all(r["n"] == r["m"] == ml.DEFAULT_RECOMMENDATIONS for r in per_user)


def test_recommendations_beat_random_on_held_out_plays(spark, sf001):
    counts = ml.play_counts(tables.listen_events(spark, sf001), tables.song_catalog(spark, sf001))
    keyed = counts.withColumn("h", F.pmod(F.xxhash64("user_id", "song_id"), F.lit(5)))
    train, held = keyed.where(F.col("h") != 0).drop("h"), keyed.where(F.col("h") == 0).drop("h")
    recs = ml.recommend_unplayed(train, k=10)
    hits = recs.join(held, ["user_id", "song_id"]).count()
    n_songs = counts.select("song_id").distinct().count()
    users = recs.select("user_id").distinct().count()
    held_per_user = held.count() / max(users, 1)
    random_hits = users * 10 * held_per_user / n_songs
    assert hits > random_hits, (hits, random_hits)


@pytest.mark.parametrize("folds", [3])
def test_every_user_scored_by_a_model_without_it(spark, sf001, folds):
    feats = ml.churn_features(tables.listen_events(spark, sf001))
    scored = ml.churn_scores(feats, folds=folds)
    assert scored.count() == feats.count()
