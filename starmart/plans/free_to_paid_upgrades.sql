-- First free-to-paid move per user and plays before it.
WITH ev AS (SELECT DISTINCT * EXCLUDE (source_file) FROM listen_events),
t AS (
    SELECT *, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS start_time,
        CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS DATE) AS event_date,
        NULLIF(user_id, '') AS uid
    FROM ev WHERE ts IS NOT NULL
),
p AS (SELECT * FROM t WHERE page = 'NextSong'),
k AS (SELECT uid, ts, session_id, item_in_session, level, page FROM t WHERE uid IS NOT NULL),
ff AS (SELECT uid, min((ts, session_id, item_in_session)) AS free_k FROM k WHERE level = 'free' GROUP BY 1),
up AS (
    SELECT k.uid, min((k.ts, k.session_id, k.item_in_session)) AS up_k
    FROM k JOIN ff USING (uid)
    WHERE k.level = 'paid' AND (k.ts, k.session_id, k.item_in_session) > ff.free_k
    GROUP BY 1
)
SELECT CAST(up.uid AS INTEGER) AS user_id,
    TIMESTAMP '1970-01-01 00:00:00' + to_seconds(up.up_k[1] // 1000) AS upgraded_at,
    count(k.uid) AS plays_before
FROM up LEFT JOIN k ON k.uid = up.uid AND k.page = 'NextSong' AND (k.ts, k.session_id, k.item_in_session) < up.up_k
GROUP BY up.uid, up.up_k
