-- Rows and files per UTC event date (NULL ts its own date).
SELECT CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS DATE) AS event_date,
    count(*) AS n_rows, count(DISTINCT source_file) AS n_files
FROM listen_events GROUP BY 1
