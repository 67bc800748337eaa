-- Distinct users with any event, and with a play, per ISO week.
WITH ev AS (SELECT DISTINCT * EXCLUDE (source_file) FROM listen_events),
t AS (
    SELECT *, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS start_time,
        CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS DATE) AS event_date,
        NULLIF(user_id, '') AS uid
    FROM ev WHERE ts IS NOT NULL
),
p AS (SELECT * FROM t WHERE page = 'NextSong')
SELECT CAST(isoyear(event_date) AS INTEGER) AS iso_year, CAST(weekofyear(event_date) AS INTEGER) AS iso_week,
    CAST(event_date - (isodow(event_date) - 1) * INTERVAL 1 DAY AS DATE) AS week_start,
    count(DISTINCT uid) AS n_users,
    count(DISTINCT uid) FILTER (WHERE page = 'NextSong') AS n_listeners
FROM t WHERE uid IS NOT NULL GROUP BY 1, 2, 3
