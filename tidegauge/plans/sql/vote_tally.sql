-- The six signals of every labelled bar beside their tally.
-- uses: family_signals, sentiment_history
SELECT series, close_date,
       s[1] AS sma_signal, s[2] AS ema_signal, s[3] AS rsi_signal,
       s[4] AS macd_signal, s[5] AS bollinger_signal, s[6] AS volume_signal,
       bullish_count, bearish_count, bullish_pct, overall_sentiment
FROM (SELECT series, close_date, list(signal ORDER BY family_no) AS s FROM family_signals GROUP BY ALL)
JOIN sentiment_history USING (series, close_date)
