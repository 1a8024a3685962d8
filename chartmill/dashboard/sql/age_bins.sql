-- The ages of `fact_rows` in 20 equal bins.
WITH ages AS (
    SELECT days_since_release::BIGINT AS age, min(age) OVER () AS low, max(age) OVER () AS high
    FROM fact_rows WHERE days_since_release IS NOT NULL
),
binned AS (
    SELECT *, CASE WHEN low = high THEN 1 WHEN age = high THEN 20
                   ELSE 1 + 20 * (age - low) // (high - low) END::INT AS bin
    FROM ages
)
SELECT bin, low + (bin - 1) * (high - low) / 20 AS bin_low,
       low + bin * (high - low) / 20 AS bin_high, count(*) AS tracks
FROM binned GROUP BY ALL
