WITH events AS (
    SELECT DISTINCT * EXCLUDE (source_file) FROM listen_events
), plays AS (
    SELECT date_trunc('month', make_timestamp(ts * 1000))::DATE AS month, user_id, artist
    FROM events WHERE page = 'NextSong' AND level = 'paid' AND user_id <> '' AND ts IS NOT NULL
), shares AS (
    SELECT *, 1.0::DOUBLE / count(*) OVER (PARTITION BY month, user_id) AS share FROM plays
)
SELECT month, artist, count(*) AS n_plays, count(DISTINCT user_id) AS n_users, sum(share) AS amount
FROM shares GROUP BY month, artist
