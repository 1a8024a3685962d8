-- Every archived entry with its release age and category.
SELECT *,
       CASE WHEN regexp_full_match(left(release_date, 10), '\d{4}-\d{2}-\d{2}')
            THEN (extracted_at::DATE - try_cast(left(release_date, 10) AS DATE))::INT
       END AS days_since_release,
       CASE WHEN days_since_release <= 30 THEN 'new_release'
            WHEN days_since_release <= 365 THEN 'recent' ELSE 'catalogue'
       END AS release_category
FROM chart_entries
