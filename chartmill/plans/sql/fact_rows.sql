-- The fact without the artist's genre.
-- uses: stg_tracks
SELECT * RENAME (genre AS track_genre, extracted_at AS chart_date),
       CASE WHEN regexp_full_match(release_date, '\d{4}-\d{2}-\d{2}')
            THEN (extracted_at::DATE - try_cast(release_date AS DATE))::INT
       END AS days_since_release,
       CASE WHEN days_since_release <= 30 THEN 'new_release'
            WHEN days_since_release <= 365 THEN 'recent' ELSE 'catalogue'
       END AS release_category
FROM stg_tracks
