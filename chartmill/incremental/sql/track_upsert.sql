-- The most recently extracted row of each track.
-- uses: stg_tracks
SELECT track_id, track_name, artist_name, genre, chart_market, price, extracted_at,
       min(loaded_at) OVER (PARTITION BY track_id) AS first_loaded_at,
       max(loaded_at) OVER (PARTITION BY track_id) AS last_loaded_at
FROM stg_tracks WHERE track_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY track_id
    ORDER BY extracted_at DESC, loaded_at DESC, chart_market NULLS LAST, track_name, artist_name,
             genre NULLS LAST, price NULLS LAST) = 1
