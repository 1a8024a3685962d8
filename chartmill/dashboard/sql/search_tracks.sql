-- The track list under the default search.
-- uses: track_list
SELECT * FROM track_list
WHERE regexp_matches(track_name, 'écho|^dj |folk$', 'i')
   OR regexp_matches(artist_name, 'écho|^dj |folk$', 'i')
   OR regexp_matches(track_genre, 'écho|^dj |folk$', 'i')
