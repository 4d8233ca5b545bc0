-- The price's position within its bands.
-- uses: panel_days, bollinger_bands
SELECT series, close_date, percent_b,
       CASE WHEN percent_b > 0.8 THEN 'BEARISH (Near upper band - overbought)'
            WHEN percent_b < 0.2 THEN 'BULLISH (Near lower band - oversold)'
            WHEN percent_b > 0.5 THEN 'BULLISH (Above middle band)'
            ELSE 'BEARISH (Below middle band)' END AS signal
FROM panel_days JOIN bollinger_bands USING (series, close_date)
