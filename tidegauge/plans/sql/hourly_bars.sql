-- Open, high, low and close per series and UTC hour.
-- uses: ticks
SELECT series, timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour_start,
       arg_min(price, ts) AS open_price, max(price) AS high_price, min(price) AS low_price,
       arg_max(price, ts) AS close_price, count(*) AS tick_count
FROM ticks
GROUP BY ALL
