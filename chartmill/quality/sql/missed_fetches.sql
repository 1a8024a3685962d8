-- Due chart weeks without entries.
WITH weeks AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 7 DAY))::DATE
               AS snapshot_date
    FROM chart_entries
),
present AS (SELECT DISTINCT chart_id, snapshot_date FROM chart_entries)
SELECT s.chart_id, w.snapshot_date, s.chart_market,
       (SELECT max(p.snapshot_date) FROM present p
        WHERE p.chart_id = s.chart_id AND p.snapshot_date < w.snapshot_date) AS last_present
FROM chart_sources s JOIN weeks w ON w.snapshot_date >= s.listed_on
WHERE NOT EXISTS (
    SELECT 1 FROM present p WHERE p.chart_id = s.chart_id AND p.snapshot_date = w.snapshot_date)
