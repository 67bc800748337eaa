-- Nulls, empty strings and distinct values of every log column.
SELECT 'source_file' AS column_name, count(*) AS n_rows, count(*) - count(source_file) AS n_null, count(*) FILTER (WHERE source_file = '') AS n_empty, count(DISTINCT source_file) AS n_distinct FROM listen_events
UNION ALL
SELECT 'artist' AS column_name, count(*) AS n_rows, count(*) - count(artist) AS n_null, count(*) FILTER (WHERE artist = '') AS n_empty, count(DISTINCT artist) AS n_distinct FROM listen_events
UNION ALL
SELECT 'auth' AS column_name, count(*) AS n_rows, count(*) - count(auth) AS n_null, count(*) FILTER (WHERE auth = '') AS n_empty, count(DISTINCT auth) AS n_distinct FROM listen_events
UNION ALL
SELECT 'first_name' AS column_name, count(*) AS n_rows, count(*) - count(first_name) AS n_null, count(*) FILTER (WHERE first_name = '') AS n_empty, count(DISTINCT first_name) AS n_distinct FROM listen_events
UNION ALL
SELECT 'gender' AS column_name, count(*) AS n_rows, count(*) - count(gender) AS n_null, count(*) FILTER (WHERE gender = '') AS n_empty, count(DISTINCT gender) AS n_distinct FROM listen_events
UNION ALL
SELECT 'item_in_session' AS column_name, count(*) AS n_rows, count(*) - count(item_in_session) AS n_null, CAST(0 AS BIGINT) AS n_empty, count(DISTINCT item_in_session) AS n_distinct FROM listen_events
UNION ALL
SELECT 'last_name' AS column_name, count(*) AS n_rows, count(*) - count(last_name) AS n_null, count(*) FILTER (WHERE last_name = '') AS n_empty, count(DISTINCT last_name) AS n_distinct FROM listen_events
UNION ALL
SELECT 'length' AS column_name, count(*) AS n_rows, count(*) - count(length) AS n_null, CAST(0 AS BIGINT) AS n_empty, count(DISTINCT length) AS n_distinct FROM listen_events
UNION ALL
SELECT 'level' AS column_name, count(*) AS n_rows, count(*) - count(level) AS n_null, count(*) FILTER (WHERE level = '') AS n_empty, count(DISTINCT level) AS n_distinct FROM listen_events
UNION ALL
SELECT 'location' AS column_name, count(*) AS n_rows, count(*) - count(location) AS n_null, count(*) FILTER (WHERE location = '') AS n_empty, count(DISTINCT location) AS n_distinct FROM listen_events
UNION ALL
SELECT 'method' AS column_name, count(*) AS n_rows, count(*) - count(method) AS n_null, count(*) FILTER (WHERE method = '') AS n_empty, count(DISTINCT method) AS n_distinct FROM listen_events
UNION ALL
SELECT 'page' AS column_name, count(*) AS n_rows, count(*) - count(page) AS n_null, count(*) FILTER (WHERE page = '') AS n_empty, count(DISTINCT page) AS n_distinct FROM listen_events
UNION ALL
SELECT 'registration' AS column_name, count(*) AS n_rows, count(*) - count(registration) AS n_null, CAST(0 AS BIGINT) AS n_empty, count(DISTINCT registration) AS n_distinct FROM listen_events
UNION ALL
SELECT 'session_id' AS column_name, count(*) AS n_rows, count(*) - count(session_id) AS n_null, CAST(0 AS BIGINT) AS n_empty, count(DISTINCT session_id) AS n_distinct FROM listen_events
UNION ALL
SELECT 'song' AS column_name, count(*) AS n_rows, count(*) - count(song) AS n_null, count(*) FILTER (WHERE song = '') AS n_empty, count(DISTINCT song) AS n_distinct FROM listen_events
UNION ALL
SELECT 'status' AS column_name, count(*) AS n_rows, count(*) - count(status) AS n_null, CAST(0 AS BIGINT) AS n_empty, count(DISTINCT status) AS n_distinct FROM listen_events
UNION ALL
SELECT 'ts' AS column_name, count(*) AS n_rows, count(*) - count(ts) AS n_null, CAST(0 AS BIGINT) AS n_empty, count(DISTINCT ts) AS n_distinct FROM listen_events
UNION ALL
SELECT 'user_agent' AS column_name, count(*) AS n_rows, count(*) - count(user_agent) AS n_null, count(*) FILTER (WHERE user_agent = '') AS n_empty, count(DISTINCT user_agent) AS n_distinct FROM listen_events
UNION ALL
SELECT 'user_id' AS column_name, count(*) AS n_rows, count(*) - count(user_id) AS n_null, count(*) FILTER (WHERE user_id = '') AS n_empty, count(DISTINCT user_id) AS n_distinct FROM listen_events
