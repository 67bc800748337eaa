-- Share of each day's plays made at the paid level.
WITH ev AS (SELECT DISTINCT * EXCLUDE (source_file) FROM listen_events),
t AS (
    SELECT *, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS start_time,
        CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS DATE) AS event_date,
        NULLIF(user_id, '') AS uid
    FROM ev WHERE ts IS NOT NULL
),
p AS (SELECT * FROM t WHERE page = 'NextSong')
SELECT event_date, count(*) AS n_plays, count(*) FILTER (WHERE level = 'paid') AS n_paid,
    (count(*) FILTER (WHERE level = 'paid'))::DOUBLE / count(*) AS paid_share
FROM p GROUP BY 1
