"""Data-quality jobs: how plays relate to the catalog, and what the raw log looks like.

Plays name songs by free text, so some miss the catalog (case, blanks, Unicode form, typos) and
some hit several catalog ids. These jobs measure that. Each one reduces the play side to distinct
(artist, song) keys with counts before joining the catalog, so a hit song carried by a large
share of the log crosses the shuffle as one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import is_play, user_id_text
from starmart.functions.text import normalize_key
from starmart.operators.dedupe import distinct_events
from starmart.operators.match import catalog_pairs, match_catalog, split_hot_keys_match
from starmart.session import stored
from starmart.sources import tables


def match_plays_to_catalog_rows(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every (play, catalog row) pair with equal artist/title, repeats on both sides kept."""
    plays = log.where(is_play()).select("source_file", "user_id", "session_id",
                                        "item_in_session", "ts", "artist", "song")
    cat = catalog.select("artist_name", "title", "song_id", "artist_id")
    return split_hot_keys_match(plays, cat).select("source_file", "user_id", "session_id",
                                                   "item_in_session", "ts", "song_id",
                                                   "artist_id")


def _play_keys(log: DataFrame) -> DataFrame:
    """Distinct-event plays counted per reported (artist, song), with their user count.

    The counts are stored: a join that only filters them would otherwise be moved before the
    counting, and shuffle the log once more.
    """
    plays = distinct_events(log.where(is_play()), "artist", "song", "user_id")
    return stored(plays.groupBy("artist", "song").agg(
        F.count(F.lit(1)).alias("n_plays"),
        F.count_distinct(user_id_text("user_id")).alias("n_users")), "play-keys")


def unmatched_plays_rows(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays per reported (artist, song) that no catalog row names exactly; NULL keys included."""
    keys = _play_keys(log)
    pairs = catalog_pairs(catalog, columns=())
    return match_catalog(keys, pairs, how="left_anti").select("artist", "song", "n_plays",
                                                              "n_users")


def ambiguous_catalog_matches_rows(catalog: DataFrame, log: DataFrame) -> DataFrame:
    """Catalog (artist, title) pairs held by more than one song id, with the plays they get."""
    multi = (catalog.groupBy("artist_name", "title")
             .agg(F.count_distinct("song_id").alias("n_song_ids"))
             .where(F.col("n_song_ids") > 1))
    keys = _play_keys(log).select("artist", "song", "n_plays")
    joined = multi.join(keys, (multi["artist_name"] == keys["artist"])
                        & (multi["title"] == keys["song"]), "left")
    return joined.select(F.col("artist_name").alias("artist"), "title", "n_song_ids",
                         F.coalesce("n_plays", F.lit(0)).alias("n_plays"))


def _normalized_catalog(catalog: DataFrame) -> DataFrame:
    c = catalog.select("artist_name", "title", "song_id").distinct()
    return c.select("artist_name", "title", "song_id",
                    normalize_key("artist_name").alias("n_artist"),
                    normalize_key("title").alias("n_title"))


def _exact_misses(log: DataFrame, catalog: DataFrame) -> DataFrame:
    keys = _play_keys(log).where(F.col("artist").isNotNull() & F.col("song").isNotNull())
    return match_catalog(keys, catalog_pairs(catalog, columns=()), how="left_anti")


def normalized_title_matches_rows(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays that miss the catalog exactly but match after NFC, trimming and lower-casing both
    sides, with the sorted song ids they recover."""
    misses = _exact_misses(log, catalog).select(
        "artist", "song", "n_plays",
        normalize_key("artist").alias("n_artist"), normalize_key("song").alias("n_title"))
    cat = _normalized_catalog(catalog).select("n_artist", "n_title", "song_id")
    joined = misses.join(cat, ["n_artist", "n_title"])
    return joined.groupBy("artist", "song", "n_plays").agg(
        F.array_sort(F.collect_set("song_id")).alias("song_ids")).select(
        "artist", "song", "n_plays", "song_ids")


# Largest edit distance at which a catalog title is suggested for an unmatched play title.
MAX_EDIT_DISTANCE = 3


def _segment_bounds(length: F.Column, i: int, parts: int) -> tuple[F.Column, F.Column]:
    """Start (0-based) and length of segment ``i`` when a string of ``length`` code points is
    cut into ``parts`` near-equal consecutive segments."""
    start = F.floor(length * i / parts)
    end = F.floor(length * (i + 1) / parts)
    return start.cast("int"), (end - start).cast("int")


def _title_segments(titles: DataFrame, parts: int) -> DataFrame:
    """One row per (catalog title, segment): ``len_key`` (title length), ``seg_no``, ``seg``."""
    length = F.char_length("n_title")
    segs = []
    for i in range(parts):
        start, size = _segment_bounds(length, i, parts)
        segs.append(F.struct(F.lit(i).alias("seg_no"),
                             F.substring(F.col("n_title"), start + 1, size).alias("seg")))
    return titles.select("n_artist", "title", "n_title", length.alias("len_key"),
                         F.explode(F.array(*segs)).alias("s")).select(
        "n_artist", "title", "n_title", "len_key", "s.seg_no", "s.seg")


def _song_probes(songs: DataFrame, parts: int, max_distance: int) -> DataFrame:
    """For each played title, the substrings of which one equals segment ``seg_no`` of any title of
    length ``len_key`` within ``max_distance`` edits.

    Take the first segment up to which there are fewer edits than segments. It is unchanged, with as
    many edits before it as segments, and the rest of them after it. Edits before it bound how far
    its start has shifted, edits after it how far its distance from the end has."""
    n = F.char_length("n_song")
    lengths = F.sequence(F.greatest(n - max_distance, F.lit(0)), n + max_distance)
    by_len = songs.withColumn("len_key", F.explode(lengths))
    def placed(i: int):
        start, size = _segment_bounds(F.col("len_key"), i, parts)
        return lambda d: F.struct(F.lit(i).alias("seg_no"), (start + d).alias("pos"),
                                  size.alias("size"))

    def shifts(i: int):
        longer, after = n - F.col("len_key"), max_distance - i
        return F.sequence(F.greatest(F.lit(-i), longer - after), F.least(F.lit(i), longer + after))

    rows = [F.transform(shifts(i), placed(i)) for i in range(parts)]
    probes = by_len.select("*", F.explode(F.flatten(F.array(*rows))).alias("p"))
    fits = (F.col("p.pos") >= 0) & (F.col("p.pos") + F.col("p.size") <= n)
    return probes.where(fits).select(
        *songs.columns, "len_key", F.col("p.seg_no").alias("seg_no"),
        F.expr("substring(n_song, p.pos + 1, p.size)").alias("seg")).distinct()


def fuzzy_title_matches_rows(log: DataFrame, catalog: DataFrame,
                             max_distance: int = MAX_EDIT_DISTANCE) -> DataFrame:
    """Catalog titles by the same (normalized) artist within ``max_distance`` edits of an
    unmatched play title.

    Candidates come from exact segment blocking: a catalog title is cut into
    ``max_distance + 1`` segments, and any string within ``max_distance`` edits of it keeps at
    least one segment unchanged, shifted by few positions. Play titles and
    catalog titles are therefore joined on (normalized artist, title length, segment number,
    segment text), never compared pairwise inside an artist, and only candidates sharing a
    segment are scored with Spark's built-in ``levenshtein`` (with an early-exit threshold).
    """
    parts = max_distance + 1
    misses = _exact_misses(log, catalog).select(
        "artist", "song", "n_plays",
        normalize_key("artist").alias("n_artist"), normalize_key("song").alias("n_song"))
    cat = _normalized_catalog(catalog)
    exact_after_norm = cat.select(F.col("n_artist").alias("c_artist"),
                                  F.col("n_title").alias("c_title")).distinct()
    still = misses.join(
        exact_after_norm,
        (F.col("n_artist") == F.col("c_artist")) & (F.col("n_song") == F.col("c_title")),
        "left_anti").join(cat.select("n_artist").distinct(), "n_artist", "left_semi")
    probes = _song_probes(still, parts, max_distance)
    segments = _title_segments(cat.select("n_artist", "title", "n_title").distinct(), parts)
    pairs = probes.join(segments, ["n_artist", "len_key", "seg_no", "seg"]).select(
        "artist", "song", "n_plays", "n_song", "title", "n_title").distinct()
    scored = pairs.withColumn("distance", F.levenshtein("n_song", "n_title", max_distance))
    hits = scored.where((F.col("distance") >= 1) & (F.col("distance") <= max_distance))
    return hits.select("artist", "song", "title", F.col("distance").cast("int"), "n_plays")


def _played_catalog_ids(catalog: DataFrame, log: DataFrame, id_col: str) -> DataFrame:
    """Distinct ``id_col`` values of catalog rows whose artist/title some play names exactly."""
    played = log.where(is_play()).select(F.col("artist").alias("p_artist"),
                                         F.col("song").alias("p_song")).distinct()
    rows = catalog.where(F.col(id_col).isNotNull()).select("artist_name", "title",
                                                           id_col).distinct()
    cond = (rows["artist_name"] == played["p_artist"]) & (rows["title"] == played["p_song"])
    return rows.join(played, cond, "left_semi").select(id_col).distinct()


def songs_never_played_rows(catalog: DataFrame, log: DataFrame) -> DataFrame:
    """Catalog song ids none of whose rows any play names exactly, with their row counts."""
    counts = (catalog.where(F.col("song_id").isNotNull()).groupBy("song_id")
              .agg(F.count(F.lit(1)).alias("n_rows")))
    return counts.join(_played_catalog_ids(catalog, log, "song_id"), "song_id", "left_anti")


def artists_never_played_rows(catalog: DataFrame, log: DataFrame) -> DataFrame:
    """Catalog artist ids none of whose rows any play names exactly, with their song counts."""
    counts = (catalog.where(F.col("artist_id").isNotNull()).groupBy("artist_id")
              .agg(F.count_distinct("song_id").alias("n_songs")))
    return counts.join(_played_catalog_ids(catalog, log, "artist_id"), "artist_id",
                       "left_anti")


def play_length_mismatch_rows(log: DataFrame, catalog: DataFrame,
                              tolerance_seconds: float = 1.0) -> DataFrame:
    """Per catalog song id: (play, catalog row) pairs, pairs whose played length differs from
    the duration by more than ``tolerance_seconds``, and the largest difference.

    Plays are first counted per (artist, song, length), so each join row stands for many plays.
    """
    plays = distinct_events(log.where(is_play() & F.col("length").isNotNull()),
                            "artist", "song", "length")
    per_length = plays.groupBy("artist", "song", "length").agg(F.count(F.lit(1)).alias("n"))
    cat = catalog.where(F.col("song_id").isNotNull()).select("artist_name", "title", "song_id",
                                                             "duration")
    pairs = match_catalog(per_length, cat)
    diff = F.abs(F.col("length") - F.col("duration"))
    return pairs.groupBy("song_id").agg(
        F.sum("n").alias("n_pairs"),
        F.sum(F.when(diff > tolerance_seconds, F.col("n")).otherwise(0)).alias("n_mismatched"),
        F.max(diff).alias("max_abs_diff"))


def profile_columns_rows(log: DataFrame) -> DataFrame:
    """Per column of the log: rows, NULLs, empty strings and distinct non-NULL values.

    The table is unpivoted to (column, value) once, so every column's distinct count comes out of
    one partial aggregation on (column, value) instead of one expansion per column. Doubles are
    compared by value (``-0.0`` equals ``0.0``).
    """
    string_cols = {f.name for f in log.schema.fields if f.dataType.simpleString() == "string"}
    double_cols = {f.name for f in log.schema.fields if f.dataType.simpleString() == "double"}

    def as_text(c: str) -> F.Column:
        if c in double_cols:
            return (F.col(c) + F.lit(0.0)).cast("string")
        return F.col(c).cast("string")

    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), as_text(c).alias("value"),
                                 F.lit(c in string_cols).alias("is_string"))
                        for c in log.columns])
    long = log.select(F.explode(entries).alias("e")).select("e.*")
    per_value = long.groupBy("column_name", "value", "is_string").agg(
        F.count(F.lit(1)).alias("n"))
    counted = per_value.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
        F.coalesce(F.sum(F.when(F.col("is_string") & (F.col("value") == ""), F.col("n"))),
                   F.lit(0)).alias("n_empty"),
        F.count("value").alias("n_distinct"))
    # An empty log still has its columns.
    names = log.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, log.columns))).alias("column_name"))
    return names.join(counted, "column_name", "left").na.fill(0)


def _log_and_catalog(fn, catalog_first: bool = False):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        log = tables.listen_events(spark, source_dir)
        cat = tables.song_catalog(spark, source_dir)
        return fn(cat, log) if catalog_first else fn(log, cat)
    run.__name__ = fn.__name__.removesuffix("_rows")
    run.__doc__ = f"{fn.__doc__}\n\nReads ``listen_events`` and ``song_catalog``."
    return run


match_plays_to_catalog = _log_and_catalog(match_plays_to_catalog_rows)
unmatched_plays = _log_and_catalog(unmatched_plays_rows)
ambiguous_catalog_matches = _log_and_catalog(ambiguous_catalog_matches_rows, catalog_first=True)
normalized_title_matches = _log_and_catalog(normalized_title_matches_rows)
fuzzy_title_matches = _log_and_catalog(fuzzy_title_matches_rows)
songs_never_played = _log_and_catalog(songs_never_played_rows, catalog_first=True)
artists_never_played = _log_and_catalog(artists_never_played_rows, catalog_first=True)
play_length_mismatch = _log_and_catalog(play_length_mismatch_rows)


def profile_staging_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column profile of the stored activity log of ``source_dir``."""
    return profile_columns_rows(tables.listen_events(spark, source_dir))
