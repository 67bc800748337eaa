-- Events per page, method and status.
WITH ev AS (SELECT DISTINCT * EXCLUDE (source_file) FROM listen_events)
SELECT page, method, status, count(*) AS n_events FROM ev GROUP BY 1, 2, 3
