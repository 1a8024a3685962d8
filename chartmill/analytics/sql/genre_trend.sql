-- Each genre's weekly share, its share a week earlier and its share over four weeks.
WITH counts AS (
    SELECT snapshot_date, chart_market, trim(genre, ' ') AS genre, count(*) AS entries
    FROM (SELECT DISTINCT * FROM chart_entries) WHERE genre IS NOT NULL GROUP BY 1, 2, 3
),
recent AS (
    SELECT c.*, o.entries AS others, if(o.genre = c.genre, o.entries, 0) AS own,
           c.snapshot_date - o.snapshot_date AS days
    FROM counts c JOIN counts o
      ON o.chart_market = c.chart_market AND c.snapshot_date - o.snapshot_date BETWEEN 0 AND 21
)
SELECT snapshot_date, chart_market, genre, entries,
       entries / sum(others) FILTER (days = 0) AS share,
       sum(own) FILTER (days = 7) / sum(others) FILTER (days = 7) AS previous_share,
       sum(own) / sum(others) AS share_4w
FROM recent GROUP BY snapshot_date, chart_market, genre, entries
