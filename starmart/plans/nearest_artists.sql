WITH places AS (
    SELECT DISTINCT artist_id, TRY_CAST(artist_latitude AS DOUBLE) AS lat,
        TRY_CAST(artist_longitude AS DOUBLE) AS lon
    FROM song_catalog WHERE artist_id IS NOT NULL
), valid AS (
    SELECT artist_id, radians(lat) AS lat, radians(lon) AS lon FROM places
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), pairs AS (
    SELECT a.artist_id, b.artist_id AS other_artist_id, min(2 * 6371 * asin(sqrt(least(1,
        pow(sin(abs(a.lat - b.lat) / 2), 2)
        + cos(a.lat) * cos(b.lat) * pow(sin(abs(a.lon - b.lon) / 2), 2))))) AS distance_km
    FROM valid a JOIN valid b ON a.artist_id <> b.artist_id GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY distance_km, other_artist_id)
        AS rank FROM pairs
)
SELECT artist_id, CAST(rank AS INT) AS rank, other_artist_id, distance_km FROM ranked WHERE rank <= 5
