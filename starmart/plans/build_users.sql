-- The users dimension: distinct profiles of logged-in rows on any page.
SELECT DISTINCT CAST(user_id AS INTEGER) AS user_id, first_name, last_name, gender, level
FROM listen_events
WHERE user_id <> ''
