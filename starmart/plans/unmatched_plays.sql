-- Plays per reported artist and song with no exact catalog entry.
WITH ev AS (SELECT DISTINCT * EXCLUDE (source_file) FROM listen_events)
SELECT artist, song, count(*) AS n_plays, count(DISTINCT NULLIF(user_id, '')) AS n_users
FROM ev p
WHERE page = 'NextSong'
  AND NOT EXISTS (SELECT 1 FROM song_catalog c WHERE c.artist_name = p.artist AND c.title = p.song)
GROUP BY artist, song
