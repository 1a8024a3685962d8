-- The tracks of each cohort that chart in each later week.
-- uses: entry_facts
WITH debuts AS (
    SELECT track_id, snapshot_date AS debut_week, release_category
    FROM entry_facts WHERE track_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY snapshot_date, feed_id, entry_pos) = 1
),
followed AS (
    SELECT *, unnest(generate_series(
        0, ((SELECT max(snapshot_date) FROM chart_entries) - debut_week) // 7))::INT AS weeks_after
    FROM debuts
),
present AS (SELECT DISTINCT track_id, snapshot_date FROM chart_entries)
SELECT debut_week, release_category, weeks_after, count(*) AS cohort_tracks,
       count(p.track_id) AS charting_tracks, count(p.track_id) / count(*) AS retention
FROM followed f LEFT JOIN present p
  ON p.track_id = f.track_id AND p.snapshot_date = debut_week + 7 * weeks_after
GROUP BY ALL
