-- Rows each staging load appends.
WITH se AS (
WITH l AS (
    SELECT file, line_no, line FROM event_lines
),
j AS (
    SELECT *, coalesce(NOT regexp_matches(line, '^\s*$'), false) AS non_blank,
        coalesce(json_valid(line) AND regexp_matches(line, '^\s*\{'), false) AS is_object
    FROM l
),
k AS (
    SELECT *, CASE WHEN is_object THEN len(json_keys(line)) <> len(list_distinct(json_keys(line))) ELSE false END AS repeated
    FROM j
),
r AS (
    SELECT *,
        CASE WHEN is_object AND NOT repeated THEN json_extract_string(line, '$."artist"') END AS artist_raw,
        CASE WHEN is_object AND NOT repeated THEN json_extract_string(line, '$."auth"') END AS auth_raw,
        CASE WHEN is_object AND NOT repeated THEN json_extract_string(line, '$."firstName"') END AS first_name_raw,
        CASE WHEN is_object AND NOT repeated THEN json_extract_string(line, '$."gender"') END AS gender_raw,
        CASE WHEN is_object AND NOT repeated THEN json_extract_string(line, '$."itemInSession"') END AS item_in_session_raw,
        CASE WHEN is_object AND NOT repeated THEN json_extract_string(line, '$."lastName"') END AS last_name_raw,
        CASE WHEN is_object AND NOT repeated THEN json_extract_string(line, '$."length"') END AS length_raw,
        CASE WHEN is_object AND NOT repeated THEN json_extract_string(line, '$."level"') END AS level_raw,
        CASE WHEN is_object AND NOT repeated THEN json_extract_string(line, '$."location"') END AS location_raw,
        CASE WHEN is_object AND NOT repeated THEN json_extract_string(line, '$."method"') END AS method_raw,
        CASE WHEN is_object AND NOT repeated THEN json_extract_string(line, '$."page"') END AS page_raw,
        CASE WHEN is_object AND NOT repeated THEN json_extract_string(line, '$."registration"') END AS registration_raw,
        CASE WHEN is_object AND NOT repeated THEN json_extract_string(line, '$."sessionId"') END AS session_id_raw,
        CASE WHEN is_object AND NOT repeated THEN json_extract_string(line, '$."song"') END AS song_raw,
        CASE WHEN is_object AND NOT repeated THEN json_extract_string(line, '$."status"') END AS status_raw,
        CASE WHEN is_object AND NOT repeated THEN json_extract_string(line, '$."ts"') END AS ts_raw,
        CASE WHEN is_object AND NOT repeated THEN json_extract_string(line, '$."userAgent"') END AS user_agent_raw,
        CASE WHEN is_object AND NOT repeated THEN json_extract_string(line, '$."userId"') END AS user_id_raw
    FROM k
),
t AS (
    SELECT *,
        artist_raw AS artist,
        auth_raw AS auth,
        first_name_raw AS first_name,
        gender_raw AS gender,
        CASE WHEN regexp_matches(NULLIF(item_in_session_raw, ''), '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(trim(NULLIF(item_in_session_raw, '')) AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(trim(NULLIF(item_in_session_raw, '')) AS INTEGER) END AS item_in_session,
        last_name_raw AS last_name,
        CASE WHEN abs(trunc(TRY_CAST(NULLIF(length_raw, '') AS DECIMAL(38, 18)))) < 1e18 THEN CAST(trunc(TRY_CAST(NULLIF(length_raw, '') AS DECIMAL(38, 18))) AS DECIMAL(18, 0)) END AS length,
        level_raw AS level,
        location_raw AS location,
        method_raw AS method,
        page_raw AS page,
        TRY_CAST(NULLIF(registration_raw, '') AS DOUBLE) AS registration,
        CASE WHEN regexp_matches(NULLIF(session_id_raw, ''), '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(trim(NULLIF(session_id_raw, '')) AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(trim(NULLIF(session_id_raw, '')) AS INTEGER) END AS session_id,
        song_raw AS song,
        CASE WHEN regexp_matches(NULLIF(status_raw, ''), '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(trim(NULLIF(status_raw, '')) AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(trim(NULLIF(status_raw, '')) AS INTEGER) END AS status,
        CASE WHEN regexp_matches(NULLIF(ts_raw, ''), '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(trim(NULLIF(ts_raw, '')) AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(trim(NULLIF(ts_raw, '')) AS BIGINT) END AS ts,
        user_agent_raw AS user_agent,
        CASE WHEN regexp_matches(NULLIF(user_id_raw, ''), '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(trim(NULLIF(user_id_raw, '')) AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(trim(NULLIF(user_id_raw, '')) AS INTEGER) END AS user_id
    FROM r
),
c AS (
    SELECT *,
        CASE WHEN NOT is_object THEN 'not_json'
             WHEN repeated THEN 'repeated_key'
             WHEN CASE WHEN NULLIF(item_in_session_raw, '') IS NOT NULL AND item_in_session IS NULL THEN 'item_in_session' WHEN NULLIF(length_raw, '') IS NOT NULL AND length IS NULL THEN 'length' WHEN NULLIF(registration_raw, '') IS NOT NULL AND registration IS NULL THEN 'registration' WHEN NULLIF(session_id_raw, '') IS NOT NULL AND session_id IS NULL THEN 'session_id' WHEN NULLIF(status_raw, '') IS NOT NULL AND status IS NULL THEN 'status' WHEN NULLIF(ts_raw, '') IS NOT NULL AND ts IS NULL THEN 'ts' WHEN NULLIF(user_id_raw, '') IS NOT NULL AND user_id IS NULL THEN 'user_id' END IS NOT NULL THEN 'bad_value' END AS reason,
        CASE WHEN NULLIF(item_in_session_raw, '') IS NOT NULL AND item_in_session IS NULL THEN 'item_in_session' WHEN NULLIF(length_raw, '') IS NOT NULL AND length IS NULL THEN 'length' WHEN NULLIF(registration_raw, '') IS NOT NULL AND registration IS NULL THEN 'registration' WHEN NULLIF(session_id_raw, '') IS NOT NULL AND session_id IS NULL THEN 'session_id' WHEN NULLIF(status_raw, '') IS NOT NULL AND status IS NULL THEN 'status' WHEN NULLIF(ts_raw, '') IS NOT NULL AND ts IS NULL THEN 'ts' WHEN NULLIF(user_id_raw, '') IS NOT NULL AND user_id IS NULL THEN 'user_id' END AS column_name
    FROM t
)
SELECT artist, auth, first_name, gender, item_in_session, last_name, length, level, location, method, page, registration, session_id, song, status, ts, user_agent, user_id
FROM c WHERE non_blank AND reason IS NULL
),
ss AS (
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
)
SELECT 'staging_events' AS table_name, count(*) AS n_rows FROM se
UNION ALL
SELECT 'staging_songs', count(*) FROM ss
