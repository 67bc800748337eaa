-- The time dimension: calendar parts of each distinct play second.
SELECT start_time,
    CAST(hour(start_time) AS INTEGER) AS hour,
    CAST(day(start_time) AS INTEGER) AS day,
    CAST(weekofyear(start_time) AS INTEGER) AS week,
    CAST(month(start_time) AS INTEGER) AS month,
    CAST(year(start_time) AS INTEGER) AS year,
    CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM (
    SELECT DISTINCT TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS start_time
    FROM listen_events
    WHERE page = 'NextSong'
)
