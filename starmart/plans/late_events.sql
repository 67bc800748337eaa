-- Log rows in a file dated after the UTC day of their ts.
WITH d AS (
    SELECT source_file, session_id, item_in_session, ts,
        CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS DATE) AS event_date,
        TRY_CAST(nullif(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS file_date
    FROM listen_events WHERE ts IS NOT NULL
)
SELECT *, CAST(file_date - event_date AS INTEGER) AS days_late FROM d WHERE file_date > event_date
