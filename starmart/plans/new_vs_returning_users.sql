-- Per date, first-time and returning active users.
WITH ev AS (SELECT DISTINCT * EXCLUDE (source_file) FROM listen_events),
t AS (
    SELECT *, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS start_time,
        CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS DATE) AS event_date,
        NULLIF(user_id, '') AS uid
    FROM ev WHERE ts IS NOT NULL
),
p AS (SELECT * FROM t WHERE page = 'NextSong'),
d AS (SELECT DISTINCT uid, event_date FROM t WHERE uid IS NOT NULL),
f AS (SELECT uid, min(event_date) AS first_date FROM d GROUP BY 1)
SELECT event_date, count(*) FILTER (WHERE event_date = first_date) AS n_new,
    count(*) FILTER (WHERE event_date > first_date) AS n_returning
FROM d JOIN f USING (uid) GROUP BY 1
