-- The track list under the default selection.
-- uses: track_list
SELECT * FROM track_list
WHERE chart_market = 'us' AND track_genre = 'Glow Pop' AND release_category = 'new_release'
