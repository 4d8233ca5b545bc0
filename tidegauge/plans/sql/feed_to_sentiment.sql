-- The verdicts on the prices that the chart responses add up to.
-- uses: ingest_market_chart as clean_prices, overall_sentiment
SELECT * EXCLUDE (summary) FROM overall_sentiment
