-- Each track with its artist's latest row at the time of its load.
-- uses: stg_tracks, artists_per_load
SELECT t.track_id, t.artist_name, t.chart_market, t.loaded_at, a.genre AS artist_genre,
       a.loaded_at AS artist_loaded_at
FROM stg_tracks t ASOF LEFT JOIN artists_per_load a
  ON t.artist_name = a.artist_name AND t.chart_market = a.chart_market
 AND t.loaded_at >= a.loaded_at
