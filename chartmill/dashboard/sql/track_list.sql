-- The unfiltered track list.
-- uses: fact_rows
SELECT track_name, artist_name, track_genre, chart_market, price_tier, release_category,
       days_since_release
FROM fact_rows
