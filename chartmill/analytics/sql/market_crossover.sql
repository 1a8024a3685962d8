-- Each track's first week and best rank in us and gb.
WITH firsts AS (
    SELECT track_id, chart_market, min(snapshot_date) AS week, min(entry_pos) + 1 AS best
    FROM chart_entries WHERE track_id IS NOT NULL GROUP BY ALL
)
SELECT track_id, us.week AS us_first, gb.week AS gb_first, us.best AS us_best, gb.best AS gb_best,
       (gb.week - us.week)::INT AS lag_days,
       CASE WHEN us.week < gb.week THEN 'us_first' WHEN gb.week < us.week THEN 'gb_first'
            WHEN us.week = gb.week THEN 'same_week' WHEN us.week IS NULL THEN 'gb_only'
            ELSE 'us_only' END AS origin
FROM (SELECT * FROM firsts WHERE chart_market = 'us') us
FULL JOIN (SELECT * FROM firsts WHERE chart_market = 'gb') gb USING (track_id)
