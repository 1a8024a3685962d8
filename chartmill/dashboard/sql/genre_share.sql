-- The ten largest genres and their shares.
-- uses: fact_rows
WITH largest AS (
    SELECT track_genre, count(*) AS tracks FROM fact_rows WHERE track_genre IS NOT NULL
    GROUP BY track_genre ORDER BY tracks DESC, track_genre LIMIT 10
)
SELECT *, tracks / sum(tracks) OVER () AS share,
       row_number() OVER (ORDER BY tracks DESC, track_genre)::INT AS place
FROM largest
