-- The vote of the six families on every labelled bar.
-- uses: family_signals
SELECT series, close_date,
       (count(*) FILTER (signal LIKE '%BULLISH%'))::INT AS bullish_count,
       (count(*) FILTER (signal LIKE '%BEARISH%'))::INT AS bearish_count,
       100 * bullish_count / (bullish_count + bearish_count) AS bullish_pct,
       CASE WHEN bullish_pct >= 70 THEN 'STRONGLY BULLISH'
            WHEN bullish_pct >= 60 THEN 'BULLISH'
            WHEN bullish_pct >= 40 THEN 'NEUTRAL'
            WHEN bullish_pct >= 30 THEN 'BEARISH'
            ELSE 'STRONGLY BEARISH' END AS overall_sentiment
FROM family_signals
GROUP BY series, close_date
