-- Foreign-key values of the built star tables with no parent row.
WITH songplays AS (
WITH matched AS (
    SELECT DISTINCT
        TIMESTAMP '1970-01-01 00:00:00' + to_seconds(e.ts // 1000) AS start_time,
        CAST(NULLIF(e.user_id, '') AS INTEGER) AS user_id,
        e.level,
        c.song_id,
        c.artist_id,
        CAST(e.session_id AS INTEGER) AS session_id,
        e.location,
        e.user_agent
    FROM listen_events e
    JOIN song_catalog c ON c.artist_name = e.artist AND c.title = e.song
    WHERE e.page = 'NextSong'
)
SELECT
    CAST(row_number() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST,
        level NULLS FIRST, song_id NULLS FIRST, artist_id NULLS FIRST, session_id NULLS FIRST,
        location NULLS FIRST, user_agent NULLS FIRST) - 1 AS BIGINT) AS songplay_id,
    *
FROM matched
),
users AS (
SELECT DISTINCT CAST(user_id AS INTEGER) AS user_id, first_name, last_name, gender, level
FROM listen_events
WHERE user_id <> ''
),
songs AS (
SELECT DISTINCT song_id, title, artist_id, year,
    CAST(trunc(duration) AS DECIMAL(18, 0)) AS duration
FROM song_catalog
WHERE song_id IS NOT NULL
),
artists AS (
SELECT artist_id, artist_name AS name, artist_location AS location,
    CAST(round(CAST(artist_latitude AS DECIMAL(38, 18))) AS DECIMAL(18, 0)) AS latitude,
    CAST(round(CAST(artist_longitude AS DECIMAL(38, 18))) AS DECIMAL(18, 0)) AS longitude
FROM (
    SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
    FROM song_catalog
    WHERE artist_id IS NOT NULL
)
),
time AS (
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
)
SELECT 'songplays' AS table_name, 'start_time' AS column_name, strftime(start_time, '%Y-%m-%d %H:%M:%S') AS value, count(*) AS n_rows FROM songplays WHERE start_time IS NOT NULL AND start_time NOT IN (SELECT start_time FROM time WHERE start_time IS NOT NULL) GROUP BY start_time
UNION ALL
SELECT 'songplays' AS table_name, 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS value, count(*) AS n_rows FROM songplays WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) GROUP BY user_id
UNION ALL
SELECT 'songplays' AS table_name, 'song_id' AS column_name, CAST(song_id AS VARCHAR) AS value, count(*) AS n_rows FROM songplays WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM songs WHERE song_id IS NOT NULL) GROUP BY song_id
UNION ALL
SELECT 'songplays' AS table_name, 'artist_id' AS column_name, CAST(artist_id AS VARCHAR) AS value, count(*) AS n_rows FROM songplays WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artists WHERE artist_id IS NOT NULL) GROUP BY artist_id
UNION ALL
SELECT 'songs' AS table_name, 'artist_id' AS column_name, CAST(artist_id AS VARCHAR) AS value, count(*) AS n_rows FROM songs WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artists WHERE artist_id IS NOT NULL) GROUP BY artist_id
