-- Rows per category and market.
-- uses: fact_rows
SELECT release_category, chart_market, count(*) AS tracks
FROM fact_rows WHERE chart_market IS NOT NULL GROUP BY ALL
