-- A trip through CSV loses nothing.
-- uses: clean_prices
SELECT * FROM clean_prices
