-- The indicators of corrected series, from their earliest correction on.
-- uses: corrected_prices as clean_prices, all_indicators
SELECT i.*
FROM all_indicators i
WHERE EXISTS (SELECT 1 FROM bars b WHERE is_corrected AND b.series = i.series AND b.close_date <= i.close_date)
