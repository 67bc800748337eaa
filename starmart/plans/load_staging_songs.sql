-- Accepted catalog bodies as typed staging rows.
WITH l AS (
    SELECT path, delivered_at, body FROM catalog_files
),
j AS (
    SELECT *, coalesce(NOT regexp_matches(body, '^\s*$'), false) AS non_blank,
        coalesce(json_valid(body) AND regexp_matches(body, '^\s*\{'), false) AS is_object
    FROM l
),
k AS (
    SELECT *, CASE WHEN is_object THEN len(json_keys(body)) <> len(list_distinct(json_keys(body))) ELSE false END AS repeated
    FROM j
),
r AS (
    SELECT *,
        CASE WHEN is_object AND NOT repeated THEN json_extract_string(body, '$."num_songs"') END AS num_songs_raw,
        CASE WHEN is_object AND NOT repeated THEN json_extract_string(body, '$."artist_id"') END AS artist_id_raw,
        CASE WHEN is_object AND NOT repeated THEN json_extract_string(body, '$."artist_latitude"') END AS artist_latitude_raw,
        CASE WHEN is_object AND NOT repeated THEN json_extract_string(body, '$."artist_longitude"') END AS artist_longitude_raw,
        CASE WHEN is_object AND NOT repeated THEN json_extract_string(body, '$."artist_location"') END AS artist_location_raw,
        CASE WHEN is_object AND NOT repeated THEN json_extract_string(body, '$."artist_name"') END AS artist_name_raw,
        CASE WHEN is_object AND NOT repeated THEN json_extract_string(body, '$."song_id"') END AS song_id_raw,
        CASE WHEN is_object AND NOT repeated THEN json_extract_string(body, '$."title"') END AS title_raw,
        CASE WHEN is_object AND NOT repeated THEN json_extract_string(body, '$."duration"') END AS duration_raw,
        CASE WHEN is_object AND NOT repeated THEN json_extract_string(body, '$."year"') END AS year_raw
    FROM k
),
t AS (
    SELECT *,
        CASE WHEN regexp_matches(NULLIF(num_songs_raw, ''), '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(trim(NULLIF(num_songs_raw, '')) AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(trim(NULLIF(num_songs_raw, '')) AS INTEGER) END AS num_songs,
        artist_id_raw AS artist_id,
        artist_latitude_raw AS artist_latitude,
        artist_longitude_raw AS artist_longitude,
        artist_location_raw AS artist_location,
        artist_name_raw AS artist_name,
        song_id_raw AS song_id,
        title_raw AS title,
        CASE WHEN abs(trunc(TRY_CAST(NULLIF(duration_raw, '') AS DECIMAL(38, 18)))) < 1e18 THEN CAST(trunc(TRY_CAST(NULLIF(duration_raw, '') AS DECIMAL(38, 18))) AS DECIMAL(18, 0)) END AS duration,
        CASE WHEN regexp_matches(NULLIF(year_raw, ''), '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(trim(NULLIF(year_raw, '')) AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(trim(NULLIF(year_raw, '')) AS INTEGER) END AS year
    FROM r
),
c AS (
    SELECT *,
        CASE WHEN NOT is_object THEN 'not_json'
             WHEN repeated THEN 'not_json'
             WHEN CASE WHEN NULLIF(num_songs_raw, '') IS NOT NULL AND num_songs IS NULL THEN 'num_songs' WHEN NULLIF(duration_raw, '') IS NOT NULL AND duration IS NULL THEN 'duration' WHEN NULLIF(year_raw, '') IS NOT NULL AND year IS NULL THEN 'year' END IS NOT NULL THEN 'bad_value' END AS reason,
        CASE WHEN NULLIF(num_songs_raw, '') IS NOT NULL AND num_songs IS NULL THEN 'num_songs' WHEN NULLIF(duration_raw, '') IS NOT NULL AND duration IS NULL THEN 'duration' WHEN NULLIF(year_raw, '') IS NOT NULL AND year IS NULL THEN 'year' END AS column_name
    FROM t
)
SELECT num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name, song_id, title, duration, year
FROM c WHERE non_blank AND reason IS NULL
