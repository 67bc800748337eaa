"""Machine-learning jobs on the activity log: churn prediction and song recommendations.

Features are built with DataFrame aggregations (one row per user), and models are Spark ML
estimators, so training and scoring are distributed like the rest of the engine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import is_play, user_id_int
from starmart.operators.best_products import best_unseen
from starmart.operators.dedupe import distinct_events
from starmart.operators.dense_index import dense_index
from starmart.operators.match import catalog_pairs, split_hot_keys_match
from starmart.session import stored
from starmart.sources import tables

# Pages that mark a cancellation; events from the first of them on are never used as features.
CANCEL_PAGES = ["Cancel", "Cancellation Confirmation"]
CHURN_PAGE = "Cancellation Confirmation"

# App pages whose share of a user's events is a feature.
FEATURE_PAGES = [
    "NextSong", "Thumbs Up", "Thumbs Down", "Add to Playlist", "Add Friend", "Roll Advert",
    "Home", "Logout", "Help", "Settings", "Save Settings", "About", "Upgrade",
    "Submit Upgrade", "Downgrade", "Submit Downgrade", "Error", "Login",
]

# Tasks that share the events of one user.
USER_PARTS = 32


def _feature_name(page: str) -> str:
    return "share_" + page.lower().replace(" ", "_")


def churn_features(log: DataFrame) -> DataFrame:
    """One row per user: ``label`` (1 if the user confirmed a cancellation) and behaviour
    features from the timed events before the user's first timed cancellation page."""
    e = (distinct_events(log).where(F.col("user_id") != "")
         .withColumn("uid", user_id_int("user_id"))
         .withColumn("k", F.struct("ts", "session_id", "item_in_session")))
    cancel = e.where(F.col("page").isin(CANCEL_PAGES)).groupBy("uid").agg(
        F.min(F.when(F.col("ts").isNotNull(), F.col("k"))).alias("cut"),
        F.max((F.col("page") == CHURN_PAGE).cast("int")).alias("label"))
    users = e.select("uid").distinct().join(cancel, "uid", "left").select(
        "uid", "cut", F.coalesce("label", F.lit(0)).alias("label"))
    # Each user's events are dealt to several tasks by their own hash, and the user's row to all.
    parts = F.explode(F.sequence(F.lit(0), F.lit(USER_PARTS - 1)))
    part = F.pmod(F.xxhash64("ts", "session_id", "item_in_session", "page"), F.lit(USER_PARTS))
    before = e.withColumn("part", part.cast("int")).join(
        users.select("uid", "cut", parts.alias("part")), ["uid", "part"]).where(
        F.col("ts").isNotNull() & (F.col("cut").isNull() | (F.col("k") < F.col("cut"))))
    n = F.count(F.lit(1))
    aggs = [n.alias("n_events"),
            F.count_distinct("session_id").alias("n_sessions"),
            F.count_distinct(F.expr("ts div 86400000")).alias("n_days"),
            F.avg((F.col("level") == "paid").cast("double")).alias("paid_share"),
            F.avg(F.when(is_play(), F.col("length"))).alias("mean_length"),
            F.max((F.col("gender") == "M").cast("double")).alias("is_male"),
            ((F.max("ts") - F.min("ts")) / 86400000.0).alias("active_days"),
            ((F.max("ts") - F.min("registration")) / 86400000.0).alias("tenure_days")]
    aggs += [(F.count(F.when(F.col("page") == p, 1)) / n).alias(_feature_name(p))
             for p in FEATURE_PAGES]
    feats = before.groupBy("uid").agg(*aggs)
    feats = feats.withColumn("events_per_session", F.col("n_events") / F.col("n_sessions"))
    return users.select("uid", "label").join(feats, "uid", "left").na.fill(0.0)


def _feature_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ("uid", "label", "fold", "weight")]


def churn_scores(features: DataFrame, folds: int = 5, seed: int = 17) -> DataFrame:
    """Churn probability of every user from a logistic regression trained on the other folds.

    Users are split into ``folds`` groups by a hash of their id; each group is scored by a model
    fitted without it, so no user is scored by a model that saw it. Classes are re-weighted in
    each training part to balance the rare churners.
    """
    cols = _feature_columns(features)
    data = features.withColumn("fold", F.pmod(F.xxhash64("uid", F.lit(seed)), F.lit(folds)))
    pos = data.agg(F.avg("label")).first()[0] or 0.0
    if pos in (0.0, 1.0):
        return data.select(F.col("uid").alias("user_id"), "label",
                           F.lit(float(pos)).alias("churn_probability"))
    data = data.checkpoint()
    assembler = VectorAssembler(inputCols=cols, outputCol="raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            regParam=0.05, elasticNetParam=0.0, maxIter=100)
    scored = []
    for f in range(folds):
        train = data.where(F.col("fold") != f)
        test = data.where(F.col("fold") == f)
        seen = train.agg(F.avg("label")).first()[0] or 0.0
        if seen in (0.0, 1.0):
            scored.append(test.select("uid", "label", F.lit(float(seen)).alias("p")))
            continue
        train = train.withColumn("weight", F.when(F.col("label") == 1, 0.5 / seen)
                                 .otherwise(0.5 / (1 - seen)))
        model = Pipeline(stages=[assembler, scaler, lr]).fit(train)
        scored.append(model.transform(test).select(
            "uid", "label", vector_to_array("probability")[1].alias("p")))
    out = reduce(DataFrame.unionByName, scored)
    return out.select(F.col("uid").alias("user_id"), F.col("label").cast("int"),
                      F.col("p").cast("double").alias("churn_probability"))


def churn_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out churn probabilities for every user of ``source_dir``'s log."""
    return churn_scores(churn_features(tables.listen_events(spark, source_dir)))


# Recommendations returned per user.
DEFAULT_RECOMMENDATIONS = 10


def play_counts(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Implicit feedback: distinct plays per (user, catalog song id) of exactly matched plays."""
    events = distinct_events(log.where(is_play() & (F.col("user_id") != "")),
                             "user_id", "artist", "song")
    # A user's plays of a title are counted before the match, which reads its plays twice.
    plays = stored(events.groupBy(user_id_int("user_id").alias("user_id"), "artist", "song").agg(
        F.count(F.lit(1)).alias("plays")), "plays")
    matched = split_hot_keys_match(plays, catalog_pairs(catalog, columns=("song_id",)),
                                   told_apart_by=["user_id", "artist", "song"])
    return (matched.where(F.col("song_id").isNotNull())
            .groupBy("user_id", "song_id").agg(F.sum("plays").cast("float").alias("plays")))


def recommend_unplayed(counts: DataFrame, k: int = DEFAULT_RECOMMENDATIONS, rank: int = 16,
                       seed: int = 7) -> DataFrame:
    """Top ``k`` songs per user that the user never played, by an implicit-feedback ALS model.

    The search leaves out songs that cannot reach a user's list, see
    :mod:`~starmart.operators.best_products`, so it need not score every user with every song.
    """
    counts = stored(counts, "counts")
    # Integer item ids for ALS, numbered without a single-task sort of all song ids.
    song_ids = dense_index(counts.select("song_id").distinct(), ["song_id"], "item").withColumn(
        "item", F.col("item").cast("int"))
    data = counts.join(song_ids, "song_id").select("user_id", "item", "plays").checkpoint()
    als = ALS(userCol="user_id", itemCol="item", ratingCol="plays", implicitPrefs=True,
              rank=rank, maxIter=10, regParam=0.1, alpha=10.0, seed=seed,
              coldStartStrategy="drop", nonnegative=True)
    model = als.fit(data)
    top = best_unseen(model.userFactors, model.itemFactors, data.select("user_id", "item"), k)
    return top.join(song_ids, "item").select("user_id", "rank", "song_id", "score")


def song_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten unplayed catalog songs per listener of ``source_dir``'s log."""
    log = tables.listen_events(spark, source_dir)
    return recommend_unplayed(play_counts(log, tables.song_catalog(spark, source_dir)))
