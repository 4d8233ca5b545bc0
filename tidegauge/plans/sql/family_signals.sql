-- The six signals of every labelled bar, one row each.
-- uses: signal_sma, signal_ema, signal_rsi, signal_macd, signal_bollinger, signal_volume
SELECT series, close_date, 1 AS family_no, signal FROM signal_sma
UNION ALL SELECT series, close_date, 2, signal FROM signal_ema
UNION ALL SELECT series, close_date, 3, signal FROM signal_rsi
UNION ALL SELECT series, close_date, 4, signal FROM signal_macd
UNION ALL SELECT series, close_date, 5, signal FROM signal_bollinger
UNION ALL SELECT series, close_date, 6, signal FROM signal_volume
