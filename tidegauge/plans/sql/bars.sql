-- The closed bars, numbered per series.
-- uses: clean_prices
SELECT *, row_number() OVER (PARTITION BY series ORDER BY close_date) AS n
FROM clean_prices
WHERE close_date < DATE '2025-09-17'
