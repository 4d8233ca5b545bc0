-- The bars on which a fast line changes sides with its slow line.
-- uses: ema, macd
WITH states AS (
    SELECT series, 'ema_12_26' AS pair_name, close_date, price, ema_12 > ema_26 AS above FROM ema
    UNION ALL
    SELECT series, 'ema_50_200', close_date, price, ema_50 > ema_200 FROM ema
    UNION ALL
    SELECT series, 'macd_signal', close_date, price, macd_line > signal_line
    FROM macd JOIN ema USING (series, close_date)
)
SELECT series, pair_name, close_date, if(above, 'up', 'down') AS direction, price
FROM states
QUALIFY above <> lag(above) OVER (PARTITION BY series, pair_name ORDER BY close_date)
