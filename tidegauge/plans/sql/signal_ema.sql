-- Price against EMA-20, and EMA-12 against EMA-26.
-- uses: panel_days, ema
SELECT series, close_date,
       concat_ws('; ',
           if(price > ema_20, 'BULLISH (above EMA-20)', 'BEARISH (below EMA-20)'),
           if(ema_12 > ema_26, 'BULLISH (EMA-12 > EMA-26)', 'BEARISH (EMA-12 < EMA-26)')) AS signal
FROM panel_days JOIN ema USING (series, close_date)
