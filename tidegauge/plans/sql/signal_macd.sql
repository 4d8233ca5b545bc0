-- The MACD line against its signal line.
-- uses: panel_days, macd
SELECT series, close_date,
       if(macd_line > signal_line,
          'BULLISH (MACD above signal); BULLISH (Positive histogram)',
          'BEARISH (MACD below signal); BEARISH (Negative histogram)') AS signal
FROM panel_days JOIN macd USING (series, close_date)
