-- The eighteen indicators of every closed bar.
-- uses: sma, ema, rsi, macd, bollinger_bands
SELECT sma.*,
       ema.* EXCLUDE (series, close_date, price),
       rsi_14, macd_line, signal_line, histogram,
       bollinger_bands.* EXCLUDE (series, close_date, price)
FROM sma
JOIN ema USING (series, close_date)
JOIN rsi USING (series, close_date)
JOIN macd USING (series, close_date)
JOIN bollinger_bands USING (series, close_date)
