-- Each market's 15 artists with the most rows.
-- uses: stg_tracks
SELECT chart_market,
       row_number() OVER (PARTITION BY chart_market ORDER BY count(*) DESC, artist_name)::INT
           AS place,
       artist_name, count(*) AS tracks
FROM stg_tracks WHERE chart_market IS NOT NULL GROUP BY chart_market, artist_name
QUALIFY place <= 15
