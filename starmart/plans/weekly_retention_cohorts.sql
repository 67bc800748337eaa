-- Weekly listener retention by first-play week.
WITH ev AS (SELECT DISTINCT * EXCLUDE (source_file) FROM listen_events),
t AS (
    SELECT *, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS start_time,
        CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS DATE) AS event_date,
        NULLIF(user_id, '') AS uid
    FROM ev WHERE ts IS NOT NULL
),
p AS (SELECT * FROM t WHERE page = 'NextSong'),
wk AS (
    SELECT DISTINCT uid, CAST(event_date - (isodow(event_date) - 1) * INTERVAL 1 DAY AS DATE) AS week
    FROM p WHERE uid IS NOT NULL
),
c AS (SELECT uid, min(week) AS cohort_week FROM wk GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, CAST((wk.week - c.cohort_week) / 7 AS INTEGER) AS week_offset,
    s.cohort_size, count(*) AS n_users
FROM wk JOIN c USING (uid) JOIN s USING (cohort_week)
GROUP BY 1, 2, 3
