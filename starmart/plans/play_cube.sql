WITH plays AS (
    SELECT DISTINCT * EXCLUDE (source_file) FROM listen_events WHERE page = 'NextSong'
), dated AS (
    SELECT date_trunc('month', make_timestamp(ts * 1000))::DATE AS month, level, gender, location,
        nullif(user_id, '') AS uid, session_id
    FROM plays
)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END,
        CASE WHEN grouping(level) = 0 THEN 'level' END, CASE WHEN grouping(gender) = 0 THEN 'gender' END,
        CASE WHEN grouping(location) = 0 THEN 'location' END) AS grouped_by,
    month, level, gender, location, count(*) AS n_plays, count(DISTINCT uid) AS n_users,
    count(DISTINCT session_id) AS n_sessions
FROM dated GROUP BY CUBE (month, level, gender, location)
