-- The top 15 artists of every selection.
-- uses: rows_per_selection
SELECT chart_market, track_genre, release_category,
       row_number() OVER (PARTITION BY chart_market, track_genre, release_category
                          ORDER BY count(*) DESC, artist_name)::INT AS place,
       artist_name, count(*) AS tracks
FROM rows_per_selection GROUP BY chart_market, track_genre, release_category, artist_name
QUALIFY place <= 15
