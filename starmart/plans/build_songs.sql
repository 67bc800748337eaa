-- The songs dimension: distinct catalog songs with an id, duration truncated to whole seconds.
SELECT DISTINCT song_id, title, artist_id, year,
    CAST(trunc(duration) AS DECIMAL(18, 0)) AS duration
FROM song_catalog
WHERE song_id IS NOT NULL
