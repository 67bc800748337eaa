-- Listeners and plays by registration month.
WITH ev AS (SELECT DISTINCT * EXCLUDE (source_file) FROM listen_events),
t AS (
    SELECT *, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS start_time,
        CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS DATE) AS event_date,
        NULLIF(user_id, '') AS uid
    FROM ev WHERE ts IS NOT NULL
),
p AS (SELECT * FROM t WHERE page = 'NextSong'),
u AS (
    SELECT uid, min(registration) AS reg, count(*) FILTER (WHERE page = 'NextSong') AS n_plays
    FROM t WHERE uid IS NOT NULL GROUP BY 1
)
SELECT CAST(date_trunc('month', TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(reg AS BIGINT) // 1000)) AS DATE) AS reg_month,
    count(*) AS n_users, CAST(sum(n_plays) AS BIGINT) AS n_plays
FROM u WHERE n_plays > 0 GROUP BY 1
