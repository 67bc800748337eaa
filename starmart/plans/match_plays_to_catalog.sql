-- Every play paired with every catalog row naming the same artist and title.
SELECT e.source_file, e.user_id, e.session_id, e.item_in_session, e.ts, c.song_id, c.artist_id
FROM listen_events e
JOIN song_catalog c ON c.artist_name = e.artist AND c.title = e.song
WHERE e.page = 'NextSong'
