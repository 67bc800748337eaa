-- The 100 most frequent song-to-next-song transitions within sessions.
WITH ev AS (SELECT DISTINCT * EXCLUDE (source_file) FROM listen_events),
p AS (
    SELECT session_id, artist, song,
        lead(artist) OVER w AS to_artist, lead(song) OVER w AS to_song,
        lead(1) OVER w AS has_next
    FROM ev WHERE page = 'NextSong'
    WINDOW w AS (PARTITION BY session_id ORDER BY item_in_session NULLS FIRST, ts NULLS FIRST,
        artist NULLS FIRST, song NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST,
        length NULLS FIRST, location NULLS FIRST, user_agent NULLS FIRST, registration NULLS FIRST,
        auth NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, gender NULLS FIRST,
        method NULLS FIRST, status NULLS FIRST)
),
c AS (
    SELECT artist AS from_artist, song AS from_song, to_artist, to_song, count(*) AS n
    FROM p WHERE has_next IS NOT NULL AND song IS NOT NULL AND to_song IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, from_artist NULLS FIRST, from_song NULLS FIRST,
        to_artist NULLS FIRST, to_song NULLS FIRST) AS INTEGER) AS rank,
    from_artist, from_song, to_artist, to_song, n
FROM c ORDER BY rank LIMIT 100
