-- Top-level keys of the single-object log lines and whether the path list loads them.
WITH o AS (
    SELECT line FROM event_lines
    WHERE coalesce(json_valid(line) AND regexp_matches(line, '^\s*\{'), false)
),
k AS (SELECT DISTINCT line_id, key_name FROM (
    SELECT row_number() OVER () AS line_id, unnest(json_keys(line)) AS key_name FROM o))
SELECT key_name, count(*) AS n_lines,
    key_name IN (SELECT substr(json_path, 4, length(json_path) - 5) FROM event_paths
                 WHERE json_path LIKE '$[''%'']') AS in_path_list
FROM k GROUP BY key_name
