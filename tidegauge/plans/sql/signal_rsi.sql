-- The zone of the RSI.
-- uses: panel_days, rsi
SELECT series, close_date, rsi_14,
       CASE WHEN rsi_14 > 70 THEN 'BEARISH (Overbought)'
            WHEN rsi_14 < 30 THEN 'BULLISH (Oversold)'
            WHEN rsi_14 > 50 THEN 'BULLISH (Above midline)'
            ELSE 'BEARISH (Below midline)' END AS signal
FROM panel_days JOIN rsi USING (series, close_date)
