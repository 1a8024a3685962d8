-- Per week, the entries that carry each key seen in any week.
-- uses: feed_documents
WITH objects AS (
    SELECT * FROM (SELECT snapshot_date, unnest(entry_list) AS entry FROM feed_documents)
    WHERE json_type(entry) = 'OBJECT'
),
cells AS (
    SELECT snapshot_date, entry,
           unnest((SELECT list_distinct(flatten(list(json_keys(entry)))) FROM objects)) AS entry_key
    FROM objects
),
typed AS (SELECT *, json_type(entry, '/' || entry_key) AS kind FROM cells)
SELECT snapshot_date, entry_key, count(kind) AS entries,
       count(*) FILTER (kind = 'NULL') AS null_entries, count(kind) / count(*) AS share
FROM typed GROUP BY ALL
