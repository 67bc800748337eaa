-- For each weekday, the hour with most plays (lowest on ties).
WITH ev AS (SELECT DISTINCT * EXCLUDE (source_file) FROM listen_events),
t AS (
    SELECT *, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS start_time,
        CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS DATE) AS event_date,
        NULLIF(user_id, '') AS uid
    FROM ev WHERE ts IS NOT NULL
),
p AS (SELECT * FROM t WHERE page = 'NextSong'),
h AS (
    SELECT CAST(dayofweek(start_time) AS INTEGER) AS weekday,
        CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS n_plays
    FROM p GROUP BY 1, 2
)
SELECT weekday, hour, n_plays, CAST(sum(n_plays) OVER (PARTITION BY weekday) AS BIGINT) AS weekday_plays
FROM h
QUALIFY row_number() OVER (PARTITION BY weekday ORDER BY n_plays DESC, hour) = 1
