-- The artists dimension: distinct on coordinate text first, then rounded (a multiset).
SELECT artist_id, artist_name AS name, artist_location AS location,
    CAST(round(CAST(artist_latitude AS DECIMAL(38, 18))) AS DECIMAL(18, 0)) AS latitude,
    CAST(round(CAST(artist_longitude AS DECIMAL(38, 18))) AS DECIMAL(18, 0)) AS longitude
FROM (
    SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
    FROM song_catalog
    WHERE artist_id IS NOT NULL
)
