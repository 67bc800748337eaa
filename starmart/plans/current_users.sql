-- Each user's profile at their latest event.
SELECT CAST(user_id AS INTEGER) AS user_id, first_name, last_name, gender, level,
    TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS last_seen
FROM listen_events
WHERE ts IS NOT NULL AND user_id <> ''
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, item_in_session DESC, session_id DESC,
    first_name DESC NULLS LAST, last_name DESC NULLS LAST, gender DESC NULLS LAST, level DESC NULLS LAST) = 1
