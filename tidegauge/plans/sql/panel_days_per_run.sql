-- The bars that each run's signals label.
-- uses: prices_per_run as clean_prices, sma
SELECT series, close_date FROM sma WHERE close_date >= series.as_of - 180 AND sma_10 IS NOT NULL
