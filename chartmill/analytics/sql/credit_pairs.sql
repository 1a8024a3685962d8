-- Performers who share a credit, each also paired with itself.
WITH pieces AS (
    SELECT DISTINCT artist_name,
           trim(unnest(regexp_split_to_array(artist_name, ' & | feat\. |, ')), ' ') AS performer
    FROM raw_tracks
)
SELECT DISTINCT a.performer AS src, b.performer AS dst
FROM pieces a JOIN pieces b USING (artist_name)
WHERE a.performer <> '' AND b.performer <> ''
