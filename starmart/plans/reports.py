"""Reports over the activity log: plays, listeners, sessions, retention and catalog coverage.

Conventions shared by the reports (each function's docstring says which apply):

- *Events*: log rows that agree on every column except ``source_file`` count once
  (:func:`starmart.operators.dedupe.distinct_events`).
- *Plays*: events whose page is exactly ``NextSong``.
- Times: ``start_time`` is the zone-free second of ``ts`` and ``event_date`` its date (UTC).
- *Users*: non-empty ``user_id`` texts; ``''`` is a logged-out event and never counts as a user.

Every aggregation here is decomposable (counts, sums, min/max, distinct counts via a partial
aggregation on the extra key), so Spark combines rows map-side before the shuffle and a hot song,
user or day reaches its reducer pre-aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.columns import (
    event_date,
    is_play,
    iso_week_monday,
    start_time,
    user_id_int,
    user_id_text,
    wall_seconds,
    weekday_from_sunday,
)
from starmart.operators.dedupe import distinct_events
from starmart.operators.sequence import with_neighbor
from starmart.operators.topk import top_k
from starmart.sources import tables


def _timed(events: DataFrame) -> DataFrame:
    """Events with a ``ts``, with ``start_time``, ``event_date`` and the user-id text ``uid``."""
    return (events.where(F.col("ts").isNotNull())
            .withColumn("start_time", start_time("ts"))
            .withColumn("event_date", event_date("ts"))
            .withColumn("uid", user_id_text("user_id")))


def _timed_plays(log: DataFrame) -> DataFrame:
    return _timed(distinct_events(log).where(is_play()))


def _n_users() -> F.Column:
    return F.count_distinct("uid").alias("n_users")


# -- plays over time ---------------------------------------------------------------------------

def plays_per_hour_rows(log: DataFrame) -> DataFrame:
    """Plays and listeners per UTC hour of day (hours without plays are absent)."""
    p = _timed_plays(log)
    return (p.groupBy(F.hour("start_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_plays"), _n_users()))


def plays_per_weekday_rows(log: DataFrame) -> DataFrame:
    """Plays, listeners and distinct dates per weekday (Sunday = 0)."""
    p = _timed_plays(log)
    return (p.groupBy(weekday_from_sunday("start_time").alias("weekday"))
            .agg(F.count(F.lit(1)).alias("n_plays"), _n_users(),
                 F.count_distinct("event_date").alias("n_days")))


def plays_per_day_rows(log: DataFrame) -> DataFrame:
    """Plays, listeners and sessions per event date; late rows count on the day they happened."""
    p = _timed_plays(log)
    return (p.groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("n_plays"), _n_users(),
                 F.count_distinct("session_id").alias("n_sessions")))


def plays_by_level_rows(log: DataFrame) -> DataFrame:
    """Plays and listeners per subscription level at the time of play (NULL a level of its own);
    a user who changed level counts under both."""
    p = _timed_plays(log)
    return p.groupBy("level").agg(F.count(F.lit(1)).alias("n_plays"), _n_users())


def paid_share_by_day_rows(log: DataFrame) -> DataFrame:
    """Per event date: plays, plays at level ``paid`` and their share."""
    p = _timed_plays(log)
    out = p.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n_plays"),
        F.count(F.when(F.col("level") == "paid", 1)).alias("n_paid"))
    return out.withColumn("paid_share", F.col("n_paid") / F.col("n_plays"))


def peak_hour_per_weekday_rows(log: DataFrame) -> DataFrame:
    """For each weekday, the hour with most plays (lowest hour on ties) and the weekday total."""
    p = _timed_plays(log)
    per_hour = p.groupBy(weekday_from_sunday("start_time").alias("weekday"),
                         F.hour("start_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_plays"))
    best = per_hour.groupBy("weekday").agg(
        F.max(F.struct(F.col("n_plays"), (-F.col("hour")).alias("neg_hour"))).alias("best"),
        F.sum("n_plays").alias("weekday_plays"))
    return best.select("weekday", (-F.col("best.neg_hour")).cast("int").alias("hour"),
                       F.col("best.n_plays").alias("n_plays"), "weekday_plays")


def plays_by_location_rows(log: DataFrame) -> DataFrame:
    """Plays and listeners per user location (NULL, the logged-out plays, its own group)."""
    p = _timed_plays(log)
    return p.groupBy("location").agg(F.count(F.lit(1)).alias("n_plays"), _n_users())


def plays_by_user_agent_rows(log: DataFrame) -> DataFrame:
    """Plays and listeners per browser string, compared with its surrounding quotes."""
    p = _timed_plays(log)
    return p.groupBy("user_agent").agg(F.count(F.lit(1)).alias("n_plays"), _n_users())


# -- users ------------------------------------------------------------------------------------

def daily_active_users_rows(log: DataFrame) -> DataFrame:
    """Distinct users with any event per date, and those with an event at level ``paid``."""
    e = _timed(distinct_events(log)).where(F.col("uid").isNotNull())
    return e.groupBy("event_date").agg(
        _n_users(),
        F.count_distinct(F.when(F.col("level") == "paid", F.col("uid"))).alias("n_paid_users"))


def weekly_active_users_rows(log: DataFrame) -> DataFrame:
    """Distinct users with any event, and with a play, per ISO week (Monday to Sunday)."""
    e = _timed(distinct_events(log)).where(F.col("uid").isNotNull())
    e = e.withColumn("week_start", iso_week_monday("event_date"))
    out = e.groupBy("week_start").agg(
        _n_users(),
        F.count_distinct(F.when(is_play(), F.col("uid"))).alias("n_listeners"))
    # The ISO week-year is the calendar year of the week's Thursday.
    return out.select(F.year(F.date_add("week_start", 3)).alias("iso_year"),
                      F.weekofyear("week_start").alias("iso_week"),
                      "week_start", "n_users", "n_listeners")


def new_vs_returning_users_rows(log: DataFrame) -> DataFrame:
    """Per date, active users whose first active date it is, and the others."""
    e = _timed(distinct_events(log)).where(F.col("uid").isNotNull())
    days = e.select("uid", "event_date").distinct()
    first = days.groupBy("uid").agg(F.min("event_date").alias("first_date"))
    joined = days.join(first, "uid")
    return joined.groupBy("event_date").agg(
        F.count(F.when(F.col("event_date") == F.col("first_date"), 1)).alias("n_new"),
        F.count(F.when(F.col("event_date") > F.col("first_date"), 1)).alias("n_returning"))


def weekly_retention_cohorts_rows(log: DataFrame) -> DataFrame:
    """Users grouped by the Monday of their first play week; per later week offset, how many
    of them played that week."""
    p = _timed_plays(log).where(F.col("uid").isNotNull())
    weeks = p.select("uid", iso_week_monday("event_date").alias("week")).distinct()
    cohort = weeks.groupBy("uid").agg(F.min("week").alias("cohort_week"))
    joined = weeks.join(cohort, "uid")
    active = joined.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("n_users"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_week").select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        "cohort_size", "n_users")


def users_without_plays_rows(log: DataFrame) -> DataFrame:
    """Users (any ``ts``) none of whose events is a play, with their events and distinct pages."""
    e = distinct_events(log).withColumn("uid", user_id_text("user_id")).where(
        F.col("uid").isNotNull())
    per_user = e.groupBy("uid").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("page").alias("n_pages"),
        F.max(F.coalesce(is_play(), F.lit(False))).alias("played"))
    return per_user.where(~F.col("played")).select(
        user_id_int("uid").alias("user_id"), "n_events", "n_pages")


def current_users_rows(log: DataFrame) -> DataFrame:
    """Each user's profile and level from their latest event by (ts, item, session)."""
    e = log.where(F.col("ts").isNotNull() & (F.col("user_id") != ""))
    latest = F.max(F.struct("ts", "item_in_session", "session_id", "first_name", "last_name",
                            "gender", "level"))
    per_user = e.groupBy("user_id").agg(latest.alias("last"))
    return per_user.select(
        user_id_int("user_id").alias("user_id"),
        *[F.col(f"last.{c}").alias(c) for c in ("first_name", "last_name", "gender", "level")],
        start_time(F.col("last.ts")).alias("last_seen"))


def users_level_history_rows(log: DataFrame) -> DataFrame:
    """Each user's level as validity intervals: one row per run of consecutive events at one
    level, ``valid_to`` the start of the next run (NULL for the current level). Events that tie on
    time and position are taken in the order of their levels."""
    e = (log.where(F.col("ts").isNotNull() & (F.col("user_id") != ""))
         .select(user_id_int("user_id").alias("user_id"), "ts", "session_id",
                 "item_in_session", "level")
         .distinct())
    order = ["ts", "session_id", "item_in_session", "level"]
    hours = F.floor(F.col("ts") / 3_600_000)
    with_prev = with_neighbor(e, ["user_id"], order, ["level"], bucket=hours,
                              direction="previous", prefix="prev_")
    starts = with_prev.where(~F.col("prev_exists")
                             | ~F.col("prev_level").eqNullSafe(F.col("level")))
    starts = starts.select("user_id", *order)
    w = with_neighbor(starts, ["user_id"], order, ["ts"], bucket=hours,
                      direction="next", prefix="next_")
    return w.select("user_id", "level", start_time("ts").alias("valid_from"),
                    start_time("next_ts").alias("valid_to"))


def free_to_paid_upgrades_rows(log: DataFrame) -> DataFrame:
    """Users whose level went from ``free`` to ``paid``: the first paid event after a free one,
    and how many plays they made before it."""
    # Events meet per user and hour, so that a very active user is spread over many tasks; only
    # one row per hour is then put in order.
    hour = Window.partitionBy("uid", "hour")
    paid, free = F.col("level") == "paid", F.col("level") == "free"
    e = (_timed(distinct_events(log)).where(F.col("uid").isNotNull())
         .select("uid", F.expr("ts div 3600000").alias("hour"), "level", is_play().alias("play"),
                 F.struct("ts", "session_id", "item_in_session").alias("k"))
         .withColumn("free_k", F.min(F.when(free, F.col("k"))).over(hour))
         .withColumn("paid_k", F.min(F.when(paid, F.col("k"))).over(hour))
         .withColumn("next_k", F.min(F.when(paid & (F.col("k") > F.col("free_k")), F.col("k")))
                     .over(hour)))
    plays = lambda before: F.count(F.when(F.col("play") & before, 1))
    hours = e.groupBy("uid", "hour").agg(
        F.max(free).alias("free"), plays(F.lit(True)).alias("plays"),
        *[F.struct(F.first(c).alias("k"), plays(F.col("k") < F.col(c)).alias("plays")).alias(c)
          for c in ("paid_k", "next_k")])
    earlier = Window.partitionBy("uid").orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1)
    moves = hours.select(
        "uid", F.coalesce(F.sum("plays").over(earlier), F.lit(0)).alias("played"),
        F.when(F.max("free").over(earlier), F.col("paid_k")).otherwise(F.col("next_k"))
        .alias("up"))
    first = moves.where(F.col("up.k").isNotNull()).groupBy("uid").agg(F.min(F.struct(
        "up.k", (F.col("played") + F.col("up.plays")).alias("plays_before"))).alias("up"))
    return first.select(user_id_int("uid").alias("user_id"),
                        start_time(F.col("up.k.ts")).alias("upgraded_at"), "up.plays_before")


def user_play_counts_rows(log: DataFrame) -> DataFrame:
    """Per user with plays: plays, sessions, distinct (artist, song) pairs, first and last play."""
    p = _timed_plays(log).where(F.col("uid").isNotNull())
    out = p.groupBy("uid").agg(
        F.count(F.lit(1)).alias("n_plays"),
        F.count_distinct("session_id").alias("n_sessions"),
        F.count_distinct(F.struct("artist", "song")).alias("n_songs"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"))
    return out.select(user_id_int("uid").alias("user_id"), "n_plays", "n_sessions", "n_songs",
                      "first_play", "last_play")


def listening_time_per_user_rows(log: DataFrame) -> DataFrame:
    """Per user with plays (any ``ts``): plays, played seconds, paid seconds, mean seconds."""
    p = (distinct_events(log).where(is_play())
         .withColumn("uid", user_id_text("user_id")).where(F.col("uid").isNotNull()))
    out = p.groupBy("uid").agg(
        F.count(F.lit(1)).alias("n_plays"),
        F.coalesce(F.sum("length"), F.lit(0.0)).alias("total_seconds"),
        F.coalesce(F.sum(F.when(F.col("level") == "paid", F.col("length"))), F.lit(0.0))
        .alias("paid_seconds"),
        F.count("length").alias("n_timed"))
    return out.select(user_id_int("uid").alias("user_id"), "n_plays", "total_seconds",
                      "paid_seconds",
                      F.when(F.col("n_timed") > 0, F.col("total_seconds") / F.col("n_timed"))
                      .alias("mean_seconds"))


def registration_cohort_plays_rows(log: DataFrame) -> DataFrame:
    """Users with plays and their plays, by the UTC month of their earliest registration."""
    e = _timed(distinct_events(log)).where(F.col("uid").isNotNull())
    per_user = e.groupBy("uid").agg(
        F.min("registration").alias("registration"),
        F.count(F.when(is_play(), 1)).alias("n_plays"))
    reg_ms = F.col("registration").cast("long")
    per_user = per_user.where(F.col("n_plays") > 0).withColumn(
        "reg_month", F.trunc(event_date(reg_ms), "month"))
    return per_user.groupBy("reg_month").agg(
        F.count(F.lit(1)).alias("n_users"), F.sum("n_plays").alias("n_plays"))


def rolling_7day_plays_per_user_rows(log: DataFrame) -> DataFrame:
    """Per user and play date: plays that day and over the seven days ending that day."""
    p = _timed_plays(log).where(F.col("uid").isNotNull())
    daily = p.groupBy("uid", "event_date").agg(F.count(F.lit(1)).alias("n_plays_day"))
    day_no = F.datediff("event_date", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("uid").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(user_id_int("uid").alias("user_id"), "event_date", "n_plays_day",
                        F.sum("n_plays_day").over(w).alias("n_plays_7d"))


# -- sessions, pages, songs -------------------------------------------------------------------

def session_summary_rows(log: DataFrame) -> DataFrame:
    """One row per session with a timed event: user, first/last second, events and plays."""
    e = _timed(distinct_events(log))
    out = e.groupBy("session_id").agg(
        F.max(user_id_int("uid")).alias("user_id"),
        F.min("start_time").alias("start_time"),
        F.max("start_time").alias("end_time"),
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(is_play(), 1)).alias("n_plays"),
        F.sum(F.when(is_play(), F.col("length"))).alias("play_seconds"))
    duration = wall_seconds("end_time") - wall_seconds("start_time")
    return out.select("session_id", "user_id", "start_time", "end_time",
                      duration.alias("duration_seconds"), "n_events", "n_plays",
                      "play_seconds")


def page_counts_rows(log: DataFrame) -> DataFrame:
    """Events, users and logged-out events per page (events with no ``ts`` included)."""
    e = distinct_events(log).withColumn("uid", user_id_text("user_id"))
    return e.groupBy("page").agg(
        F.count(F.lit(1)).alias("n_events"), _n_users(),
        F.count(F.when(F.col("user_id") == "", 1)).alias("n_logged_out"))


def status_by_page_rows(log: DataFrame) -> DataFrame:
    """Events per (page, method, status)."""
    return distinct_events(log).groupBy("page", "method", "status").agg(
        F.count(F.lit(1)).alias("n_events"))


def _song_order() -> list[F.Column]:
    return [F.col("n_plays").desc(), F.col("artist").asc_nulls_first(),
            F.col("song").asc_nulls_first()]


def top_songs_rows(log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most played (artist, song) pairs as reported by the player."""
    p = _timed_plays(log).where(F.col("song").isNotNull())
    counts = p.groupBy("artist", "song").agg(F.count(F.lit(1)).alias("n_plays"), _n_users())
    return top_k(counts, k, _song_order()).select("rank", "artist", "song", "n_plays",
                                                  "n_users")


def top_artists_rows(log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most played artists as reported, with distinct songs and listeners."""
    p = _timed_plays(log).where(F.col("artist").isNotNull())
    counts = p.groupBy("artist").agg(F.count(F.lit(1)).alias("n_plays"),
                                     F.count_distinct("song").alias("n_songs"), _n_users())
    order = [F.col("n_plays").desc(), F.col("artist").asc_nulls_first()]
    return top_k(counts, k, order).select("rank", "artist", "n_plays", "n_songs", "n_users")


def top_songs_per_day_rows(log: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most played songs of each event date."""
    p = _timed_plays(log).where(F.col("song").isNotNull())
    counts = p.groupBy("event_date", "artist", "song").agg(F.count(F.lit(1)).alias("n_plays"))
    return top_k(counts, k, _song_order(), ["event_date"]).select(
        "event_date", "rank", "artist", "song", "n_plays")


def top_songs_per_location_rows(log: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most played songs in each user location."""
    p = _timed_plays(log).where(F.col("song").isNotNull() & F.col("location").isNotNull())
    counts = p.groupBy("location", "artist", "song").agg(F.count(F.lit(1)).alias("n_plays"))
    return top_k(counts, k, _song_order(), ["location"]).select(
        "location", "rank", "artist", "song", "n_plays")


def play_transitions(log: DataFrame) -> DataFrame:
    """Each play with the next play of its session (by ``item_in_session``), skipping non-play
    events; the last play of a session has no row."""
    order = ["item_in_session", "ts", "artist", "song"]
    p = distinct_events(log.where(is_play()), "session_id", *order)
    nxt = with_neighbor(p, ["session_id"], order, ["artist", "song"],
                        bucket=F.floor(F.col("item_in_session") / 1000),
                        direction="next", prefix="to_")
    return nxt.where(F.col("to_exists")).select(
        "session_id", F.col("artist").alias("from_artist"), F.col("song").alias("from_song"),
        "to_artist", "to_song")


def song_transitions_rows(log: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent song-to-next-song transitions within sessions."""
    t = play_transitions(log).where(F.col("from_song").isNotNull()
                                    & F.col("to_song").isNotNull())
    cols = ["from_artist", "from_song", "to_artist", "to_song"]
    counts = t.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), *[F.col(c).asc_nulls_first() for c in cols]]
    return top_k(counts, k, order).select("rank", *cols, "n")


# Pages of the subscription flows: the offer page and its confirmation page.
UPGRADE_PAGES = ("Upgrade", "Submit Upgrade")
DOWNGRADE_PAGES = ("Downgrade", "Submit Downgrade")


def page_funnel_rows(log: DataFrame, offer_page: str, submit_page: str) -> DataFrame:
    """Per event date: users who opened ``offer_page``, users who reached ``submit_page``, users
    who did both that day, and the share of offer viewers who submitted."""
    e = _timed(distinct_events(log)).where(
        F.col("uid").isNotNull() & F.col("page").isin(offer_page, submit_page))
    per_user = e.groupBy("event_date", "uid").agg(
        F.max((F.col("page") == offer_page).cast("int")).alias("offered"),
        F.max((F.col("page") == submit_page).cast("int")).alias("submitted"))
    out = per_user.groupBy("event_date").agg(
        F.sum("offered").alias("n_offered"), F.sum("submitted").alias("n_submitted"),
        F.sum(F.col("offered") * F.col("submitted")).alias("n_converted"))
    return out.select("event_date", *[F.col(c).cast("long") for c in
                                      ("n_offered", "n_submitted", "n_converted")],
                      F.when(F.col("n_offered") > 0,
                             F.col("n_converted") / F.col("n_offered")).alias("conversion"))


def upgrade_funnel_rows(log: DataFrame) -> DataFrame:
    """Per day: users offered a paid upgrade, users submitting one, both, and conversion."""
    return page_funnel_rows(log, *UPGRADE_PAGES)


def downgrade_funnel_rows(log: DataFrame) -> DataFrame:
    """Per day: users opening the downgrade page, users submitting a downgrade, both, and the
    share who went through with it."""
    return page_funnel_rows(log, *DOWNGRADE_PAGES)


# Page logged when an advert is played to a listener.
ADVERT_PAGE = "Roll Advert"


def advert_load_rows(log: DataFrame) -> DataFrame:
    """Per event date: adverts rolled, plays at the free level, and adverts per 100 free plays
    (NULL on a day without free plays) — how heavily free listeners are interrupted."""
    e = _timed(distinct_events(log))
    out = e.groupBy("event_date").agg(
        F.count(F.when(F.col("page") == ADVERT_PAGE, 1)).alias("n_adverts"),
        F.count(F.when(is_play() & (F.col("level") == "free"), 1)).alias("n_free_plays"))
    out = out.where((F.col("n_adverts") > 0) | (F.col("n_free_plays") > 0))
    return out.withColumn("adverts_per_100_plays", F.when(
        F.col("n_free_plays") > 0, F.col("n_adverts") * 100.0 / F.col("n_free_plays")))


# -- catalog -----------------------------------------------------------------------------------

def catalog_year_stats_rows(catalog: DataFrame) -> DataFrame:
    """Per release year (0 = unknown): distinct songs and the duration range."""
    c = catalog.where(F.col("song_id").isNotNull())
    return c.groupBy("year").agg(F.count_distinct("song_id").alias("n_songs"),
                                 F.min("duration").alias("min_duration"),
                                 F.max("duration").alias("max_duration"))


def songs_per_artist_rows(catalog: DataFrame) -> DataFrame:
    """Per artist id: distinct songs, titles and names, and the longest duration."""
    c = catalog.where(F.col("artist_id").isNotNull() & F.col("song_id").isNotNull())
    return c.groupBy("artist_id").agg(
        F.count_distinct("song_id").alias("n_songs"),
        F.count_distinct("title").alias("n_titles"),
        F.count_distinct("artist_name").alias("n_names"),
        F.max("duration").alias("max_duration"))


def artist_coordinate_variant_rows(catalog: DataFrame) -> DataFrame:
    """Artists whose catalog rows write their coordinates in more than one way: distinct
    coordinate texts and distinct coordinate values (as numbers). More texts than values means
    the differences are formatting only (``11.3`` vs ``11.30``), which the artists dimension
    still keeps as separate rows; more than one value is a real conflict."""
    c = catalog.where(F.col("artist_id").isNotNull())
    coords = c.select("artist_id", "artist_latitude", "artist_longitude").distinct()
    values = F.struct(F.col("artist_latitude").cast("double").alias("lat"),
                      F.col("artist_longitude").cast("double").alias("lon"))
    out = coords.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("n_text_variants"),
        F.count_distinct(values).alias("n_value_variants"))
    return out.where(F.col("n_text_variants") > 1)


# -- entry points over a source folder ---------------------------------------------------------

def _over_log(fn):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(tables.listen_events(spark, source_dir))
    run.__name__ = fn.__name__.removesuffix("_rows")
    run.__doc__ = f"{fn.__doc__}\n\nReads ``listen_events`` from ``source_dir``."
    return run


def _over_catalog(fn):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(tables.song_catalog(spark, source_dir))
    run.__name__ = fn.__name__.removesuffix("_rows")
    run.__doc__ = f"{fn.__doc__}\n\nReads ``song_catalog`` from ``source_dir``."
    return run


plays_per_hour = _over_log(plays_per_hour_rows)
plays_per_weekday = _over_log(plays_per_weekday_rows)
plays_per_day = _over_log(plays_per_day_rows)
plays_by_level = _over_log(plays_by_level_rows)
paid_share_by_day = _over_log(paid_share_by_day_rows)
peak_hour_per_weekday = _over_log(peak_hour_per_weekday_rows)
plays_by_location = _over_log(plays_by_location_rows)
plays_by_user_agent = _over_log(plays_by_user_agent_rows)
daily_active_users = _over_log(daily_active_users_rows)
weekly_active_users = _over_log(weekly_active_users_rows)
new_vs_returning_users = _over_log(new_vs_returning_users_rows)
weekly_retention_cohorts = _over_log(weekly_retention_cohorts_rows)
users_without_plays = _over_log(users_without_plays_rows)
current_users = _over_log(current_users_rows)
users_level_history = _over_log(users_level_history_rows)
free_to_paid_upgrades = _over_log(free_to_paid_upgrades_rows)
user_play_counts = _over_log(user_play_counts_rows)
listening_time_per_user = _over_log(listening_time_per_user_rows)
registration_cohort_plays = _over_log(registration_cohort_plays_rows)
rolling_7day_plays_per_user = _over_log(rolling_7day_plays_per_user_rows)
session_summary = _over_log(session_summary_rows)
page_counts = _over_log(page_counts_rows)
status_by_page = _over_log(status_by_page_rows)
top_songs = _over_log(top_songs_rows)
top_artists = _over_log(top_artists_rows)
top_songs_per_day = _over_log(top_songs_per_day_rows)
top_songs_per_location = _over_log(top_songs_per_location_rows)
song_transitions = _over_log(song_transitions_rows)
catalog_year_stats = _over_catalog(catalog_year_stats_rows)
songs_per_artist = _over_catalog(songs_per_artist_rows)
upgrade_funnel = _over_log(upgrade_funnel_rows)
downgrade_funnel = _over_log(downgrade_funnel_rows)
advert_load = _over_log(advert_load_rows)
artist_coordinate_variants = _over_catalog(artist_coordinate_variant_rows)


CUBE_DIMENSIONS = ["month", "level", "gender", "location"]


def play_cube_rows(log: DataFrame) -> DataFrame:
    """Plays, listeners and sessions for every combination of month, level, gender and location, with
    all subtotals. ``grouped_by`` names the dimensions of a row; the others are NULL in it.

    Plays are first counted per user and session, so the 16 groupings work on those few rows.
    """
    plays = distinct_events(log).where(is_play())
    counted = plays.groupBy(
        F.trunc(event_date("ts"), "month").alias("month"), *CUBE_DIMENSIONS[1:],
        user_id_text("user_id").alias("uid"), "session_id").agg(F.count(F.lit(1)).alias("n"))
    cube = counted.cube(*CUBE_DIMENSIONS).agg(
        F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_DIMENSIONS])
        .alias("grouped_by"), F.sum("n").alias("n_plays"), _n_users(),
        F.count_distinct("session_id").alias("n_sessions"))
    return cube.select("grouped_by", *CUBE_DIMENSIONS, "n_plays", "n_users", "n_sessions")


def play_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """One summary table for dashboards, from the stored log."""
    return play_cube_rows(tables.listen_events(spark, source_dir))


def artist_royalties_rows(log: DataFrame, fee: float = 1.0) -> DataFrame:
    """Each paying user's monthly ``fee``, split equally over the plays of the month: per month and
    artist the plays, the users behind them and the amount."""
    paid = distinct_events(log).where(
        is_play() & (F.col("level") == "paid") & (F.col("user_id") != "") & F.col("ts").isNotNull())
    per_artist = paid.groupBy(F.trunc(event_date("ts"), "month").alias("month"), "user_id",
                              "artist").agg(F.count(F.lit(1)).alias("n"))
    per_user = per_artist.groupBy("month", "user_id").agg(F.sum("n").alias("n_all"))
    return per_artist.join(per_user, ["month", "user_id"]).groupBy("month", "artist").agg(
        F.sum("n").alias("n_plays"), F.count(F.lit(1)).alias("n_users"),
        F.sum(F.lit(fee) * F.col("n") / F.col("n_all")).alias("amount"))


def artist_royalties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly royalty statement over the stored log."""
    return artist_royalties_rows(tables.listen_events(spark, source_dir))
