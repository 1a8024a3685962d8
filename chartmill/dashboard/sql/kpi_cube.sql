-- The headline figures of every selection.
-- uses: rows_per_selection
SELECT chart_market, track_genre, release_category, count(*) AS row_count,
       count(DISTINCT track_name) AS total_tracks, count(DISTINCT artist_name) AS unique_artists,
       count(DISTINCT genre) AS genres, round_even(avg(days_since_release), 0)::BIGINT AS avg_days,
       count(*) FILTER (days_since_release <= 30) AS new_releases
FROM rows_per_selection GROUP BY ALL
