-- Headline figures per market and week of extraction, which starts on Sunday.
-- uses: entry_facts
SELECT date_trunc('week', extracted_at::DATE + 1)::DATE - 1 AS week_start, chart_market,
       count(*) AS entries, count(DISTINCT track_id) AS tracks,
       count(*) FILTER (release_category = 'new_release') AS new_releases,
       avg(days_since_release) AS avg_days, avg(price) AS avg_price
FROM (SELECT DISTINCT * FROM entry_facts) GROUP BY ALL
