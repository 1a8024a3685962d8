-- Weeks in which a track's most frequent price in a market moved.
WITH weekly AS (
    SELECT track_id, chart_market, snapshot_date, price,
           CASE WHEN price = 0 THEN 'free' WHEN price < 1.29 THEN 'standard' ELSE 'premium' END
               AS price_tier
    FROM (SELECT DISTINCT * FROM chart_entries) WHERE track_id IS NOT NULL AND price IS NOT NULL
    GROUP BY track_id, chart_market, snapshot_date, price
    QUALIFY row_number() OVER (PARTITION BY track_id, chart_market, snapshot_date
                               ORDER BY count(*) DESC, price DESC) = 1
)
SELECT track_id, chart_market, snapshot_date, lag(snapshot_date) OVER in_time AS previous_date,
       price, lag(price) OVER in_time AS previous_price,
       price_tier, lag(price_tier) OVER in_time AS previous_tier
FROM weekly
WINDOW in_time AS (PARTITION BY track_id, chart_market ORDER BY snapshot_date)
QUALIFY price <> previous_price
