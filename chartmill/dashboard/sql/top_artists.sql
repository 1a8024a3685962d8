-- The 15 artists with the most rows.
-- uses: fact_rows
SELECT artist_name, count(*) AS tracks,
       row_number() OVER (ORDER BY count(*) DESC, artist_name)::INT AS place
FROM fact_rows GROUP BY artist_name
QUALIFY place <= 15
