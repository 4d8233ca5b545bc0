-- Each series' latest verdict and its summary sentence.
-- uses: bars, sentiment_history
SELECT series, close_date, price, bullish_count, bearish_count, bullish_pct, overall_sentiment,
       format('Technical analysis shows {} bullish and {} bearish signals ({}% bullish). Overall sentiment: {}',
              bullish_count, bearish_count, round_even(bullish_pct, 0)::INT, overall_sentiment) AS summary
FROM sentiment_history JOIN bars USING (series, close_date)
QUALIFY close_date = max(close_date) OVER (PARTITION BY series)
