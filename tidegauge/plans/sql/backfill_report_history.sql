-- The verdicts of the last seven runs.
-- uses: panel_days_per_run as panel_days, overall_sentiment, ema
SELECT v.series.as_of, v.series.name AS series, close_date, v.price, ema_200,
       bullish_count, bearish_count, bullish_pct, overall_sentiment
FROM overall_sentiment v JOIN ema USING (series, close_date)
