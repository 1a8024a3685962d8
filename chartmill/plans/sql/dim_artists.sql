-- The fact summed up per artist and market.
-- uses: fct_track_performance
SELECT artist_name, chart_market, any_value(artist_genre) AS genre,
       count(DISTINCT track_id) AS total_tracks_charted,
       count(DISTINCT track_genre) AS genre_diversity,
       sum(price) / count(price) AS avg_track_price,
       min(release_date) AS earliest_release, max(release_date) AS latest_release,
       count(*) FILTER (release_category = 'new_release') AS new_release_count,
       count(*) FILTER (release_category = 'catalogue') AS catalogue_count,
       max(loaded_at) AS last_seen_at
FROM fct_track_performance
GROUP BY ALL
