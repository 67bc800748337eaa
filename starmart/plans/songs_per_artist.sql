-- Catalog size per artist.
SELECT artist_id, count(DISTINCT song_id) AS n_songs, count(DISTINCT title) AS n_titles,
    count(DISTINCT artist_name) AS n_names, max(duration) AS max_duration
FROM song_catalog WHERE artist_id IS NOT NULL AND song_id IS NOT NULL GROUP BY artist_id
