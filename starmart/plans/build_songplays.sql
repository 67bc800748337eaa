-- The songplays fact: distinct matched plays numbered in ascending order of all eight columns.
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
