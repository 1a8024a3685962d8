-- The histogram of the raw tracks' ages.
-- uses: fact_rows, age_bins
SELECT * FROM age_bins
