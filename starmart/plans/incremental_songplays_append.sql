-- The fact built from files dated up to 2026-12-31, plus the later files' new tuples numbered after it.
WITH old AS (
    SELECT DISTINCT
        TIMESTAMP '1970-01-01 00:00:00' + to_seconds(e.ts // 1000) AS start_time,
        CAST(NULLIF(e.user_id, '') AS INTEGER) AS user_id, e.level, c.song_id, c.artist_id,
        CAST(e.session_id AS INTEGER) AS session_id, e.location, e.user_agent
    FROM listen_events e
    JOIN song_catalog c ON c.artist_name = e.artist AND c.title = e.song
    WHERE e.page = 'NextSong' AND TRY_CAST(nullif(regexp_extract(regexp_extract(e.source_file, '([^/]*)$', 1), '(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) <= DATE '2026-12-31'
),
new AS (
    SELECT DISTINCT
        TIMESTAMP '1970-01-01 00:00:00' + to_seconds(e.ts // 1000) AS start_time,
        CAST(NULLIF(e.user_id, '') AS INTEGER) AS user_id, e.level, c.song_id, c.artist_id,
        CAST(e.session_id AS INTEGER) AS session_id, e.location, e.user_agent
    FROM listen_events e
    JOIN song_catalog c ON c.artist_name = e.artist AND c.title = e.song
    WHERE e.page = 'NextSong' AND NOT coalesce(TRY_CAST(nullif(regexp_extract(regexp_extract(e.source_file, '([^/]*)$', 1), '(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) <= DATE '2026-12-31', false)
    EXCEPT
    SELECT * FROM old
),
numbered_old AS (
    SELECT CAST(row_number() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST, song_id NULLS FIRST, artist_id NULLS FIRST, session_id NULLS FIRST, location NULLS FIRST, user_agent NULLS FIRST) - 1 AS BIGINT) AS songplay_id, * FROM old
),
numbered_new AS (
    SELECT CAST((SELECT count(*) FROM old) + row_number() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST, song_id NULLS FIRST, artist_id NULLS FIRST, session_id NULLS FIRST, location NULLS FIRST, user_agent NULLS FIRST) - 1 AS BIGINT) AS songplay_id, * FROM new
)
SELECT * FROM numbered_old
UNION ALL
SELECT * FROM numbered_new
