-- Plays per user-day and over the seven days ending that day.
WITH ev AS (SELECT DISTINCT * EXCLUDE (source_file) FROM listen_events),
t AS (
    SELECT *, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS start_time,
        CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS DATE) AS event_date,
        NULLIF(user_id, '') AS uid
    FROM ev WHERE ts IS NOT NULL
),
p AS (SELECT * FROM t WHERE page = 'NextSong'),
d AS (SELECT uid, event_date, count(*) AS n_plays_day FROM p WHERE uid IS NOT NULL GROUP BY 1, 2)
SELECT CAST(uid AS INTEGER) AS user_id, event_date, n_plays_day,
    CAST(sum(n_plays_day) OVER (PARTITION BY uid ORDER BY event_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS n_plays_7d
FROM d
