WITH plays AS (
    SELECT DISTINCT user_id, ts // 1000 AS first, ts // 1000 + CAST(trunc(length) AS BIGINT) AS last
    FROM listen_events
    WHERE page = 'NextSong' AND user_id <> '' AND ts IS NOT NULL AND length IS NOT NULL
), seconds AS (
    SELECT unnest(range(first, last)) AS second, user_id FROM plays
), counted AS (
    SELECT second, count(DISTINCT user_id) AS users FROM seconds GROUP BY second
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY second // 86400 ORDER BY users DESC, second) AS place
    FROM counted
)
SELECT CAST(make_timestamp(second * 1000000) AS DATE) AS event_date, users AS peak_users,
    make_timestamp(second * 1000000) AS peak_time
FROM ranked WHERE place = 1
