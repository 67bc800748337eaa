-- Plays missing the catalog only by case, outer blanks or Unicode form.
WITH ev AS (SELECT DISTINCT * EXCLUDE (source_file) FROM listen_events),
p AS (
    SELECT artist, song, count(*) AS n_plays FROM ev
    WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL GROUP BY 1, 2
),
miss AS (
    SELECT * FROM p
    WHERE NOT EXISTS (SELECT 1 FROM song_catalog c WHERE c.artist_name = p.artist AND c.title = p.song)
),
cat AS (SELECT DISTINCT lower(trim(nfc_normalize(artist_name), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160) || chr(8239) || chr(12288))) AS na, lower(trim(nfc_normalize(title), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160) || chr(8239) || chr(12288))) AS nt, song_id FROM song_catalog)
SELECT m.artist, m.song, m.n_plays, list_sort(list_distinct(list(c.song_id))) AS song_ids
FROM miss m JOIN cat c ON c.na = lower(trim(nfc_normalize(m.artist), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160) || chr(8239) || chr(12288))) AND c.nt = lower(trim(nfc_normalize(m.song), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160) || chr(8239) || chr(12288)))
GROUP BY 1, 2, 3
