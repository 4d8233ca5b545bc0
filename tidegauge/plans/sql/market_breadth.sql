-- How much of the market passes each test, per day.
-- uses: indicator_panel, sentiment_history
SELECT close_date,
       count(*) AS series_count,
       count(*) FILTER (price > sma_50) AS above_sma_50,
       count(*) FILTER (price > ema_200) AS above_ema_200,
       count(*) FILTER (rsi_14 > 70) AS overbought,
       count(*) FILTER (rsi_14 < 30) AS oversold,
       count(*) FILTER (overall_sentiment IN ('BULLISH', 'STRONGLY BULLISH')) AS bullish_series,
       sum(bullish_pct * market_cap) FILTER (market_cap > 0)
           / sum(market_cap) FILTER (market_cap > 0) AS cap_weighted_bullish_pct
FROM indicator_panel JOIN sentiment_history USING (series, close_date)
GROUP BY close_date
