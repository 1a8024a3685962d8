-- The fact after a trip through CSV, which cannot tell empty text from null.
-- uses: fct_track_performance
SELECT * REPLACE (
    nullif(track_id, '') AS track_id, nullif(track_name, '') AS track_name,
    nullif(artist_name, '') AS artist_name, nullif(album_name, '') AS album_name,
    nullif(chart_market, '') AS chart_market, nullif(track_genre, '') AS track_genre,
    nullif(artist_genre, '') AS artist_genre, coalesce(release_date, '') AS release_date)
FROM fct_track_performance
