-- Songs and duration range per release year.
SELECT year, count(DISTINCT song_id) AS n_songs, min(duration) AS min_duration, max(duration) AS max_duration
FROM song_catalog WHERE song_id IS NOT NULL GROUP BY year
