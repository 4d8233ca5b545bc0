-- Runs of at least five bars with the same price.
-- uses: bars
WITH islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY series, price ORDER BY n) AS island,
           n = max(n) OVER (PARTITION BY series) AS is_last
    FROM bars
)
SELECT series, min(close_date) AS run_start, max(close_date) AS run_end, count(*) AS bar_count, price,
       bool_or(is_last) AS is_current
FROM islands
WHERE price IS NOT NULL
GROUP BY series, price, island
HAVING count(*) >= 5
