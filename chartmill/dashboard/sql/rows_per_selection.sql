-- Each fact row once for every selection that shows it; null stands for all.
-- uses: fact_rows
SELECT if(mask & 1 > 0, f.chart_market, NULL) AS chart_market,
       if(mask & 2 > 0, f.track_genre, NULL) AS track_genre,
       if(mask & 4 > 0, f.release_category, NULL) AS release_category,
       f.track_genre AS genre, track_name, artist_name, days_since_release
FROM (SELECT *, unnest(range(8)) AS mask FROM fact_rows) f
WHERE (mask & 1 = 0 OR f.chart_market IS NOT NULL) AND (mask & 2 = 0 OR f.track_genre IS NOT NULL)
