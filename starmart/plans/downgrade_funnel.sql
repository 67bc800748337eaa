-- Per day: users opening the downgrade page, users submitting a downgrade, both, and the share.
WITH ev AS (SELECT DISTINCT * EXCLUDE (source_file) FROM listen_events),
u AS (
    SELECT CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS DATE) AS event_date,
        user_id,
        max(CASE WHEN page = 'Downgrade' THEN 1 ELSE 0 END) AS offered,
        max(CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END) AS submitted
    FROM ev
    WHERE ts IS NOT NULL AND user_id <> '' AND page IN ('Downgrade', 'Submit Downgrade')
    GROUP BY 1, 2
)
SELECT event_date, CAST(sum(offered) AS BIGINT) AS n_offered,
    CAST(sum(submitted) AS BIGINT) AS n_submitted,
    CAST(sum(offered * submitted) AS BIGINT) AS n_converted,
    CASE WHEN sum(offered) > 0 THEN sum(offered * submitted) / sum(offered) END AS conversion
FROM u GROUP BY event_date
