-- Filtered and listed rows per selection, for patterns that mean the same in RE2 as in Java.
-- uses: fact_rows
WITH asked AS (
    SELECT *, coalesce(search_text, '') AS pattern,
           try(regexp_matches('', coalesce(search_text, ''))) IS NOT NULL AS is_valid
    FROM dashboard_selections
),
shown AS (
    SELECT selection_id, is_valid, if(is_valid, pattern, '') AS pattern,
           track_name, artist_name, track_genre
    FROM asked s LEFT JOIN fact_rows f
      ON (coalesce(s.chart_market, 'All') IN ('All', f.chart_market))
     AND (coalesce(s.genre, 'All') IN ('All', f.track_genre))
     AND (coalesce(s.release_category, 'All') IN ('All', f.release_category))
)
SELECT selection_id, count(track_name) AS filtered_rows,
       if(is_valid, count(*) FILTER (regexp_matches(track_name, pattern, 'i')
                                     OR regexp_matches(artist_name, pattern, 'i')
                                     OR regexp_matches(track_genre, pattern, 'i')), NULL)
           AS listed_rows
FROM shown GROUP BY selection_id, is_valid
