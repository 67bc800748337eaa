-- Raw log files below log_data_east/ with line counts and the date in the name.
SELECT file, count(*) AS n_lines,
    count(*) FILTER (WHERE regexp_matches(line, '^\s*$')) AS n_blank,
    TRY_CAST(nullif(regexp_extract(regexp_extract(file, '([^/]*)$', 1), '(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS file_date
FROM event_lines
WHERE starts_with(file, 'log_data_east/')
GROUP BY file
