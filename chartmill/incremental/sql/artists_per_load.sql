-- The row that speaks for each artist and market in each load.
-- uses: trimmed_artists
SELECT * FROM trimmed_artists
QUALIFY row_number() OVER (PARTITION BY artist_name, chart_market, loaded_at
                           ORDER BY extracted_at, genre NULLS LAST) = 1
