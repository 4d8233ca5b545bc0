-- EMAs, MACD and RSI of the closes that the quotes add up to.
-- uses: daily_close as clean_prices, stream_indicators
SELECT * FROM stream_indicators
