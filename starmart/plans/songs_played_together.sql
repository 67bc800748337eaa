WITH held AS (
    SELECT DISTINCT session_id, artist, song FROM listen_events
    WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
), songs AS (
    SELECT artist, song, count(*) AS n FROM held GROUP BY ALL
), pairs AS (
    SELECT a.artist, a.song, b.artist AS other_artist, b.song AS other_song, count(*) AS n_shared
    FROM held a JOIN held b ON a.session_id = b.session_id
        AND (a.artist <> b.artist OR a.song <> b.song)
    GROUP BY ALL
), scored AS (
    SELECT p.*, n_shared / (s.n + o.n - n_shared) AS similarity
    FROM pairs p JOIN songs s ON p.artist = s.artist AND p.song = s.song
    JOIN songs o ON p.other_artist = o.artist AND p.other_song = o.song
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY artist, song
        ORDER BY similarity DESC, other_artist, other_song) AS rank FROM scored
)
SELECT artist, song, CAST(rank AS INT) AS rank, other_artist, other_song, n_shared, similarity
FROM ranked WHERE rank <= 10
