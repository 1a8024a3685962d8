-- A version for an artist's first load and for every change of genre.
-- uses: artists_per_load
WITH changes AS (
    SELECT * FROM artists_per_load
    QUALIFY [genre] IS DISTINCT FROM
            lag([genre]) OVER (PARTITION BY artist_name, chart_market ORDER BY loaded_at)
)
SELECT artist_name, chart_market, (row_number() OVER in_time)::INT AS version, genre,
       loaded_at AS valid_from, lead(loaded_at) OVER in_time AS valid_to,
       lead(loaded_at) OVER in_time IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY artist_name, chart_market ORDER BY loaded_at)
