-- Price against the three simple moving averages.
-- uses: panel_days, sma
SELECT series, close_date,
       concat_ws('; ',
           if(price > sma_10, 'BULLISH (above SMA-10)', 'BEARISH (below SMA-10)'),
           if(price > sma_20, 'BULLISH (above SMA-20)', 'BEARISH (below SMA-20)'),
           if(price > sma_50, 'BULLISH (above SMA-50)', 'BEARISH (below SMA-50)')) AS signal
FROM panel_days JOIN sma USING (series, close_date)
