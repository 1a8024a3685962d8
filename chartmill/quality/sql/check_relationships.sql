-- Artists and markets of tracks without a parent row.
-- uses: stg_tracks, stg_artists, fct_track_performance, dim_artists
SELECT 'stg_tracks' AS child_model, 'stg_artists' AS parent_model, artist_name, chart_market,
       count(*) AS orphan_rows
FROM stg_tracks ANTI JOIN stg_artists USING (artist_name, chart_market)
WHERE chart_market IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'fct_track_performance', 'dim_artists', artist_name, chart_market, count(*)
FROM fct_track_performance ANTI JOIN dim_artists USING (artist_name, chart_market)
WHERE chart_market IS NOT NULL GROUP BY ALL
