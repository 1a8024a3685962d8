-- Each track's best rank per chart and week.
SELECT chart_id, snapshot_date, track_id, min(entry_pos) + 1 AS chart_rank
FROM chart_entries WHERE track_id IS NOT NULL GROUP BY ALL
