-- Chart points, popularity and the three commonest genres per artist and market.
WITH taken AS (
    SELECT DISTINCT feed_id, entry_pos, chart_id, snapshot_date, chart_market,
           trim(artist_name, ' ') AS artist_name, trim(genre, ' ') AS genre
    FROM chart_entries WHERE artist_name IS NOT NULL
),
standings AS (
    SELECT artist_name, chart_market, count(*) AS chart_weeks, min(pos) + 1 AS best_rank,
           sum((1000 + pos) // (pos + 1))::BIGINT AS points
    FROM (SELECT artist_name, chart_market, chart_id, snapshot_date, min(entry_pos) AS pos
          FROM taken GROUP BY ALL)
    GROUP BY ALL
),
tags AS (
    SELECT artist_name, chart_market, list(genre ORDER BY entries DESC, genre)[:3] AS genres
    FROM (SELECT artist_name, chart_market, genre, count(*) AS entries
          FROM taken WHERE genre <> '' GROUP BY ALL)
    GROUP BY ALL
)
SELECT standings.*,
       round(100 * ln(1 + points) / ln(1 + max(points) OVER (PARTITION BY chart_market)))::INT
           AS popularity,
       array_to_string(genres, ' | ') AS genre_tags
FROM standings LEFT JOIN tags USING (artist_name, chart_market)
