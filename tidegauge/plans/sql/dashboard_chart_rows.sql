-- The lines that the five chart pages plot, for each series' newest 100 bars.
-- uses: all_indicators
WITH newest AS (
    SELECT * FROM all_indicators
    QUALIFY row_number() OVER (PARTITION BY series ORDER BY close_date DESC) <= 100
), pages (page, line_names) AS (
    VALUES ('sma', ['price', 'sma_10', 'sma_20', 'sma_50']),
           ('ema', ['price', 'ema_20', 'ema_50', 'ema_200']),
           ('macd', ['macd_line', 'signal_line', 'histogram']),
           ('rsi', ['rsi_14']),
           ('bollinger_bands', ['price', 'upper_band', 'middle_band', 'lower_band', 'bb_width', 'percent_b'])
)
SELECT page, series, close_date, line_name, line_value
FROM newest UNPIVOT INCLUDE NULLS (line_value FOR line_name IN (COLUMNS(* EXCLUDE (series, close_date))))
JOIN (SELECT page, unnest(line_names) AS line_name FROM pages) USING (line_name)
