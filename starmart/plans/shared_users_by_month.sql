WITH active AS (
    SELECT DISTINCT date_trunc('month', make_timestamp(ts * 1000))::DATE AS month, user_id
    FROM listen_events WHERE user_id <> '' AND ts IS NOT NULL
), sizes AS (
    SELECT month, count(*) AS n FROM active GROUP BY month
), shared AS (
    SELECT a.month, b.month AS other_month, count(*) AS n
    FROM active a JOIN active b ON a.user_id = b.user_id AND a.month <= b.month GROUP BY ALL
)
SELECT a.month, b.month AS other_month, a.n + b.n - coalesce(s.n, 0) AS n_either,
    coalesce(s.n, 0) AS n_both
FROM sizes a JOIN sizes b ON a.month <= b.month
LEFT JOIN shared s ON s.month = a.month AND s.other_month = b.month
