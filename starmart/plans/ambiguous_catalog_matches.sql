-- Catalog artist-title pairs held by several song ids, with their plays.
WITH ev AS (SELECT DISTINCT * EXCLUDE (source_file) FROM listen_events),
k AS (SELECT artist, song, count(*) AS n FROM ev WHERE page = 'NextSong' GROUP BY 1, 2),
m AS (
    SELECT artist_name, title, count(DISTINCT song_id) AS n_song_ids
    FROM song_catalog GROUP BY 1, 2 HAVING count(DISTINCT song_id) > 1
)
SELECT m.artist_name AS artist, m.title, m.n_song_ids, coalesce(k.n, 0) AS n_plays
FROM m LEFT JOIN k ON k.artist = m.artist_name AND k.song = m.title
