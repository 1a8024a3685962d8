-- The latest row per artist and market.
-- uses: trimmed_artists
SELECT * FROM trimmed_artists
QUALIFY row_number() OVER (
    PARTITION BY artist_name, chart_market
    ORDER BY loaded_at DESC, extracted_at, genre NULLS LAST) = 1
