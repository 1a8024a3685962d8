-- One row per model row and checked column that is null.
-- uses: stg_tracks, stg_artists, fct_track_performance, dim_artists
WITH tracks AS (
    SELECT 'stg_tracks' AS model, track_id, track_name, artist_name, chart_market FROM stg_tracks
    UNION ALL
    SELECT 'fct_track_performance', track_id, track_name, artist_name, chart_market
    FROM fct_track_performance
),
every_row AS (
    SELECT model, track_id, artist_name, chart_market FROM tracks
    UNION ALL SELECT 'stg_artists', NULL, artist_name, chart_market FROM stg_artists
    UNION ALL SELECT 'dim_artists', NULL, artist_name, chart_market FROM dim_artists
)
SELECT model, 'track_id' AS column_name, track_id, artist_name, chart_market
FROM tracks WHERE track_id IS NULL
UNION ALL SELECT model, 'track_name', track_id, artist_name, chart_market
FROM tracks WHERE track_name IS NULL
UNION ALL SELECT model, 'artist_name', track_id, artist_name, chart_market
FROM every_row WHERE artist_name IS NULL
UNION ALL SELECT model, 'chart_market', track_id, artist_name, chart_market
FROM every_row WHERE chart_market IS NULL
UNION ALL SELECT 'dim_artists', 'total_tracks_charted', NULL, artist_name, chart_market
FROM dim_artists WHERE total_tracks_charted IS NULL
