-- Catalog song ids that no play names exactly.
WITH played AS (SELECT DISTINCT artist, song FROM listen_events WHERE page = 'NextSong'),
pid AS (
    SELECT DISTINCT c.song_id FROM song_catalog c
    JOIN played p ON c.artist_name = p.artist AND c.title = p.song
    WHERE c.song_id IS NOT NULL
)
SELECT song_id, count(*) AS n_rows FROM song_catalog
WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM pid)
GROUP BY song_id
