-- Rows per price tier.
-- uses: fact_rows
SELECT price_tier, count(*) AS tracks FROM fact_rows GROUP BY ALL
