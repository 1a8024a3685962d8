-- The values outside each declared list.
-- uses: stg_tracks, fact_rows
WITH offending AS (
    SELECT 'stg_tracks' AS model, 'chart_market' AS column_name, chart_market AS bad_value
    FROM stg_tracks WHERE chart_market NOT IN ('us', 'gb')
    UNION ALL SELECT 'stg_tracks', 'price_tier', price_tier
    FROM stg_tracks WHERE price_tier NOT IN ('free', 'standard', 'premium')
    UNION ALL SELECT 'fct_track_performance', 'chart_market', chart_market
    FROM fact_rows WHERE chart_market NOT IN ('us', 'gb')
    UNION ALL SELECT 'fct_track_performance', 'release_category', release_category
    FROM fact_rows WHERE release_category NOT IN ('new_release', 'recent', 'catalogue')
)
SELECT *, count(*) AS row_count FROM offending GROUP BY ALL
