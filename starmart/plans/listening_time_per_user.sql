-- Played seconds per user, any ts.
WITH ev AS (SELECT DISTINCT * EXCLUDE (source_file) FROM listen_events)
SELECT CAST(user_id AS INTEGER) AS user_id, count(*) AS n_plays,
    coalesce(sum(length), 0)::DOUBLE AS total_seconds,
    coalesce(sum(length) FILTER (WHERE level = 'paid'), 0)::DOUBLE AS paid_seconds,
    sum(length) / count(length) AS mean_seconds
FROM ev WHERE page = 'NextSong' AND user_id <> '' GROUP BY user_id
