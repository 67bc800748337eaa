-- Events present in more than one log file.
SELECT session_id, item_in_session, ts, user_id, page, n_files, n_rows, first_file, last_file
FROM (
    SELECT artist, auth, first_name, gender, item_in_session, last_name, length, level, location, method, page, registration, session_id, song, status, ts, user_agent, user_id,
        count(DISTINCT source_file) AS n_files, count(*) AS n_rows,
        min(source_file) AS first_file, max(source_file) AS last_file
    FROM listen_events
    GROUP BY artist, auth, first_name, gender, item_in_session, last_name, length, level, location, method, page, registration, session_id, song, status, ts, user_agent, user_id
)
WHERE n_files >= 2
