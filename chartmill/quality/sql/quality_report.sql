-- The failures of all 21 checks.
-- uses: check_not_null, check_accepted_values
WITH lists (model, check_name, checked) AS (VALUES
    ('stg_tracks', 'not_null', ['track_id', 'track_name', 'artist_name', 'chart_market']),
    ('stg_tracks', 'accepted_values', ['chart_market', 'price_tier']),
    ('stg_artists', 'not_null', ['artist_name', 'chart_market']),
    ('fct_track_performance', 'not_null',
     ['track_id', 'track_name', 'artist_name', 'chart_market']),
    ('fct_track_performance', 'accepted_values', ['chart_market', 'release_category']),
    ('dim_artists', 'not_null', ['artist_name', 'chart_market', 'total_tracks_charted']),
    ('starter_first', 'not_null', ['id']), ('starter_first', 'unique', ['id']),
    ('starter_second', 'not_null', ['id']), ('starter_second', 'unique', ['id'])
),
declared AS (SELECT model, unnest(checked) AS column_name, check_name FROM lists),
found AS (
    SELECT model, column_name, 'not_null' AS check_name FROM check_not_null
    UNION ALL SELECT model, column_name, 'accepted_values' FROM check_accepted_values
    UNION ALL SELECT 'starter_first', 'id', 'not_null'
)
SELECT declared.*, count(found.model) AS failures, count(found.model) = 0 AS passed
FROM declared LEFT JOIN found USING (model, column_name, check_name)
GROUP BY ALL
