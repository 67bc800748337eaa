-- Artists with several coordinate texts, and how many distinct coordinate values they hold.
WITH c AS (
    SELECT DISTINCT artist_id, artist_latitude, artist_longitude
    FROM song_catalog WHERE artist_id IS NOT NULL
)
SELECT artist_id, count(*) AS n_text_variants,
    count(DISTINCT (CAST(artist_latitude AS DOUBLE), CAST(artist_longitude AS DOUBLE))) AS n_value_variants
FROM c GROUP BY artist_id HAVING count(*) > 1
