-- One row per event with its first file and number of copies.
SELECT min(source_file) AS source_file, artist, auth, first_name, gender, item_in_session, last_name, length, level, location, method, page, registration, session_id, song, status, ts, user_agent, user_id, count(*) AS n_copies
FROM listen_events
GROUP BY artist, auth, first_name, gender, item_in_session, last_name, length, level, location, method, page, registration, session_id, song, status, ts, user_agent, user_id
