-- Events, users and logged-out events per page.
WITH ev AS (SELECT DISTINCT * EXCLUDE (source_file) FROM listen_events)
SELECT page, count(*) AS n_events, count(DISTINCT NULLIF(user_id, '')) AS n_users,
    count(*) FILTER (WHERE user_id = '') AS n_logged_out
FROM ev GROUP BY page
