-- The choices of the three filters.
-- uses: fact_rows
WITH choices AS (
    SELECT 'chart_market' AS facet, chart_market AS facet_value FROM fact_rows
    UNION SELECT 'track_genre', track_genre FROM fact_rows
    UNION SELECT 'release_category', release_category FROM fact_rows
)
SELECT *, row_number() OVER (PARTITION BY facet ORDER BY facet_value)::INT AS place
FROM choices WHERE facet_value IS NOT NULL
