-- Unbroken spells: within one, the date minus a week per row so far is constant.
WITH weeks AS (
    SELECT artist_name, chart_market, snapshot_date, min(entry_pos) + 1 AS best,
           snapshot_date - 7 * row_number() OVER (
               PARTITION BY artist_name, chart_market ORDER BY snapshot_date)::INT AS spell
    FROM (SELECT * REPLACE (trim(artist_name, ' ') AS artist_name) FROM chart_entries)
    WHERE artist_name IS NOT NULL GROUP BY artist_name, chart_market, snapshot_date
)
SELECT artist_name, chart_market, min(snapshot_date) AS first_week, max(snapshot_date) AS last_week,
       count(*) AS weeks, min(best) AS best_rank
FROM weeks GROUP BY artist_name, chart_market, spell
