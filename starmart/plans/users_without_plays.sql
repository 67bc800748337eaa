-- Users with events but no play, any ts.
WITH ev AS (SELECT DISTINCT * EXCLUDE (source_file) FROM listen_events)
SELECT CAST(user_id AS INTEGER) AS user_id, count(*) AS n_events, count(DISTINCT page) AS n_pages
FROM ev WHERE user_id <> ''
GROUP BY user_id
HAVING count(*) FILTER (WHERE page = 'NextSong') = 0
