-- Each artist's five most frequent companions, by brute force.
WITH seen AS (
    SELECT DISTINCT chart_id, snapshot_date, trim(artist_name, ' ') AS artist_name
    FROM chart_entries WHERE trim(artist_name, ' ') <> ''
),
counted AS (SELECT *, count(*) OVER (PARTITION BY artist_name) AS own_weeks FROM seen)
SELECT a.artist_name,
       row_number() OVER (PARTITION BY a.artist_name ORDER BY count(*) DESC, b.artist_name)::INT
           AS place,
       b.artist_name AS other_artist, count(*) AS shared_weeks, count(*) / own_weeks AS share
FROM counted a JOIN seen b USING (chart_id, snapshot_date)
WHERE a.artist_name <> b.artist_name
GROUP BY a.artist_name, b.artist_name, own_weeks
QUALIFY place <= 5
