-- Each track with the artist row of its own load.
-- uses: stg_tracks, artists_per_load
SELECT track_id, artist_name, chart_market, loaded_at, t.genre AS track_genre,
       a.genre AS artist_genre, a.extracted_at IS NOT NULL AS matched
FROM stg_tracks t LEFT JOIN artists_per_load a USING (artist_name, chart_market, loaded_at)
