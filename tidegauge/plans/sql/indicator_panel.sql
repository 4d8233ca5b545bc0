-- The last 180 closed days that have a recent price, with all their measures.
-- uses: bars, all_indicators
SELECT bars.* EXCLUDE (n), all_indicators.* EXCLUDE (series, close_date, price)
FROM bars JOIN all_indicators USING (series, close_date)
WHERE close_date >= DATE '2025-03-21' AND sma_10 IS NOT NULL
