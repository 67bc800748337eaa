-- Per catalog song: play pairs and how many disagree on length by over a second.
WITH ev AS (SELECT DISTINCT * EXCLUDE (source_file) FROM listen_events),
p AS (SELECT * FROM ev WHERE page = 'NextSong' AND length IS NOT NULL)
SELECT c.song_id, count(*) AS n_pairs,
    count(*) FILTER (WHERE abs(p.length - c.duration) > 1.0) AS n_mismatched,
    max(abs(p.length - c.duration)) AS max_abs_diff
FROM p JOIN song_catalog c ON c.artist_name = p.artist AND c.title = p.song
WHERE c.song_id IS NOT NULL
GROUP BY c.song_id
