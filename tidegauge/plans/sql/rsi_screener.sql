-- The ten largest overbought and oversold assets of each day.
-- uses: bars, rsi
SELECT close_date, if(rsi_14 > 70, 'overbought', 'oversold') AS rsi_zone,
       (row_number() OVER (PARTITION BY close_date, rsi_14 > 70 ORDER BY market_cap DESC, series))::INT
           AS cap_rank,
       series, market_cap, rsi_14
FROM bars JOIN rsi USING (series, close_date)
WHERE price IS NOT NULL AND market_cap > 0 AND (rsi_14 > 70 OR rsi_14 < 30)
QUALIFY cap_rank <= 10
