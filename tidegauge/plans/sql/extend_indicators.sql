-- The indicators of the bars since the start of the month, over the whole history.
-- uses: all_indicators
SELECT * FROM all_indicators WHERE close_date >= DATE '2025-09-01'
