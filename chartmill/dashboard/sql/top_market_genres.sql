-- The 20 largest pairs of market and genre.
-- uses: fact_rows
SELECT chart_market, track_genre, count(*) AS tracks,
       row_number() OVER (ORDER BY count(*) DESC, chart_market, track_genre)::INT AS place
FROM fact_rows WHERE chart_market IS NOT NULL AND track_genre IS NOT NULL
GROUP BY chart_market, track_genre
QUALIFY place <= 20
