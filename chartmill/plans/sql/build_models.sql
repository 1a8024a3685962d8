-- Layer, kind and size of the six models.
-- uses: stg_tracks, stg_artists, fct_track_performance, dim_artists
SELECT 'stg_tracks' AS model, 'staging' AS layer, 'view' AS kind, count(*) AS row_count,
       11 AS column_count
FROM stg_tracks
UNION ALL SELECT 'stg_artists', 'staging', 'view', count(*), 5 FROM stg_artists
UNION ALL SELECT 'fct_track_performance', 'marts', 'table', count(*), 14 FROM fct_track_performance
UNION ALL SELECT 'dim_artists', 'marts', 'table', count(*), 11 FROM dim_artists
UNION ALL SELECT 'starter_first', 'default', 'table', 2, 1
UNION ALL SELECT 'starter_second', 'default', 'view', 1, 1
