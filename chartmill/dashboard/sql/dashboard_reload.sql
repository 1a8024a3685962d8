-- The earlier loads and the newest load, per market.
-- uses: fact_rows
SELECT if(loaded_at = (SELECT max(loaded_at) FROM raw_tracks), 'after', 'before') AS phase,
       chart_market, count(*) AS row_count, count(DISTINCT artist_name) AS unique_artists,
       max(loaded_at) AS last_loaded_at
FROM fact_rows GROUP BY phase, chart_market
