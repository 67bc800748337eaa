-- Level validity intervals per user.
WITH e AS (
    SELECT DISTINCT CAST(user_id AS INTEGER) AS user_id, ts, session_id, item_in_session, level
    FROM listen_events WHERE ts IS NOT NULL AND user_id <> ''
),
l AS (
    SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts, session_id, item_in_session) AS prev_level,
        row_number() OVER (PARTITION BY user_id ORDER BY ts, session_id, item_in_session) AS rn
    FROM e
),
s AS (
    SELECT DISTINCT ON (user_id, ts, session_id, item_in_session) user_id, level, ts, session_id, item_in_session
    FROM l WHERE rn = 1 OR prev_level IS DISTINCT FROM level
)
SELECT user_id, level, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS valid_from,
    TIMESTAMP '1970-01-01 00:00:00' + to_seconds(lead(ts) OVER (PARTITION BY user_id ORDER BY ts, session_id, item_in_session) // 1000) AS valid_to
FROM s
