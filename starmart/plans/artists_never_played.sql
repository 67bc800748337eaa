-- Catalog artist ids none of whose rows any play names exactly.
WITH played AS (SELECT DISTINCT artist, song FROM listen_events WHERE page = 'NextSong'),
pid AS (
    SELECT DISTINCT c.artist_id FROM song_catalog c
    JOIN played p ON c.artist_name = p.artist AND c.title = p.song
    WHERE c.artist_id IS NOT NULL
)
SELECT artist_id, count(DISTINCT song_id) AS n_songs FROM song_catalog
WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM pid)
GROUP BY artist_id
