-- Distinct active users, and paid ones, per date.
WITH ev AS (SELECT DISTINCT * EXCLUDE (source_file) FROM listen_events),
t AS (
    SELECT *, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS start_time,
        CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS DATE) AS event_date,
        NULLIF(user_id, '') AS uid
    FROM ev WHERE ts IS NOT NULL
),
p AS (SELECT * FROM t WHERE page = 'NextSong')
SELECT event_date, count(DISTINCT uid) AS n_users,
    count(DISTINCT uid) FILTER (WHERE level = 'paid') AS n_paid_users
FROM t WHERE uid IS NOT NULL GROUP BY 1
