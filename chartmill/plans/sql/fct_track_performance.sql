-- Fact rows with the genre of their staged artist.
-- uses: fact_rows, stg_artists
SELECT track_id, track_name, artist_name, album_name, chart_market, track_genre,
       a.genre AS artist_genre, price, price_tier, release_date, chart_date, days_since_release,
       release_category, f.loaded_at
FROM fact_rows f LEFT JOIN stg_artists a USING (artist_name, chart_market)
