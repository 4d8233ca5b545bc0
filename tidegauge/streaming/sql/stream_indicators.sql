-- EMAs, MACD and RSI over the whole history.
-- uses: ema, macd, rsi
SELECT * FROM ema JOIN macd USING (series, close_date) JOIN rsi USING (series, close_date)
