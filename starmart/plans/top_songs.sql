-- The 20 most played songs as reported.
WITH ev AS (SELECT DISTINCT * EXCLUDE (source_file) FROM listen_events),
t AS (
    SELECT *, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS start_time,
        CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS DATE) AS event_date,
        NULLIF(user_id, '') AS uid
    FROM ev WHERE ts IS NOT NULL
),
p AS (SELECT * FROM t WHERE page = 'NextSong'),
c AS (SELECT artist, song, count(*) AS n_plays, count(DISTINCT uid) AS n_users FROM p WHERE song IS NOT NULL GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY n_plays DESC, artist NULLS FIRST, song NULLS FIRST) AS INTEGER) AS rank,
    artist, song, n_plays, n_users
FROM c ORDER BY rank LIMIT 20
