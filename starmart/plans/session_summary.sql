-- One summary row per session with a timed event.
WITH ev AS (SELECT DISTINCT * EXCLUDE (source_file) FROM listen_events),
t AS (
    SELECT *, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS start_time,
        CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS DATE) AS event_date,
        NULLIF(user_id, '') AS uid
    FROM ev WHERE ts IS NOT NULL
),
p AS (SELECT * FROM t WHERE page = 'NextSong')
SELECT session_id, max(CAST(uid AS INTEGER)) AS user_id, min(start_time) AS start_time, max(start_time) AS end_time,
    CAST(date_diff('second', min(start_time), max(start_time)) AS BIGINT) AS duration_seconds,
    count(*) AS n_events, count(*) FILTER (WHERE page = 'NextSong') AS n_plays,
    sum(length) FILTER (WHERE page = 'NextSong') AS play_seconds
FROM t GROUP BY session_id
