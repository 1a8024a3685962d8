-- Names that share a match key.
-- uses: fact_rows
WITH names AS (
    SELECT artist_name, count(*) AS row_count,
           trim(regexp_replace(lower(nfc_normalize(artist_name)), '[ \t\r\n\x{a0}]+', ' ', 'g'),
                ' ') AS match_key
    FROM fact_rows GROUP BY artist_name
)
SELECT artist_name, match_key,
       first_value(artist_name) OVER (PARTITION BY match_key ORDER BY row_count DESC, artist_name)
           AS main_name,
       row_count
FROM names WHERE match_key <> ''
QUALIFY count(*) OVER (PARTITION BY match_key) > 1
