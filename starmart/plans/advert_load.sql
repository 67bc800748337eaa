-- Per day: adverts rolled, free-level plays, and adverts per 100 free plays.
WITH ev AS (SELECT DISTINCT * EXCLUDE (source_file) FROM listen_events),
d AS (
    SELECT CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS DATE) AS event_date,
        count(*) FILTER (WHERE page = 'Roll Advert') AS n_adverts,
        count(*) FILTER (WHERE page = 'NextSong' AND level = 'free') AS n_free_plays
    FROM ev WHERE ts IS NOT NULL GROUP BY 1
)
SELECT event_date, n_adverts, n_free_plays,
    CASE WHEN n_free_plays > 0 THEN n_adverts * 100.0 / n_free_plays END AS adverts_per_100_plays
FROM d WHERE n_adverts > 0 OR n_free_plays > 0
