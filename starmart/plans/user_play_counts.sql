-- Per user: plays, sessions, songs, first and last play.
WITH ev AS (SELECT DISTINCT * EXCLUDE (source_file) FROM listen_events),
t AS (
    SELECT *, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS start_time,
        CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS DATE) AS event_date,
        NULLIF(user_id, '') AS uid
    FROM ev WHERE ts IS NOT NULL
),
p AS (SELECT * FROM t WHERE page = 'NextSong')
SELECT CAST(uid AS INTEGER) AS user_id, count(*) AS n_plays, count(DISTINCT session_id) AS n_sessions,
    count(DISTINCT (artist, song)) AS n_songs, min(start_time) AS first_play, max(start_time) AS last_play
FROM p WHERE uid IS NOT NULL GROUP BY uid
