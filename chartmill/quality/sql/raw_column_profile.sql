-- Nulls, blanks and padding per text column.
WITH text_columns AS (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE table_name IN ('raw_tracks', 'raw_artists') AND data_type = 'VARCHAR'
),
cells AS (
    SELECT 'raw_tracks' AS table_name, column_name, cell
    FROM raw_tracks UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        track_id, track_name, artist_name, album_name, genre, release_date, chart_market,
        extracted_at))
    UNION ALL
    SELECT 'raw_artists', column_name, cell
    FROM raw_artists UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        artist_name, genre, chart_market, extracted_at))
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
       count(cells.column_name) - count(cell) AS null_rows,
       count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_rows,
       count(*) FILTER (NOT regexp_full_match(cell, ' *') AND (cell LIKE ' %' OR cell LIKE '% '))
           AS padded_rows,
       count(DISTINCT cell) AS distinct_values, max(length(cell))::INT AS max_length
FROM text_columns LEFT JOIN cells USING (table_name, column_name) GROUP BY ALL
