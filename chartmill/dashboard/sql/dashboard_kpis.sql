-- The unfiltered headline figures.
-- uses: fact_rows
SELECT count(*) AS row_count, count(DISTINCT track_name) AS total_tracks,
       count(DISTINCT artist_name) AS unique_artists, count(DISTINCT track_genre) AS genres,
       round_even(avg(days_since_release), 0)::BIGINT AS avg_days,
       count(*) FILTER (days_since_release <= 30) AS new_releases
FROM fact_rows
