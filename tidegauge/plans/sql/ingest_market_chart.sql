-- Each day's latest known values over all usable responses.
-- uses: align_metrics
SELECT series, epoch_ms(ts_ms)::DATE - 1 AS close_date,
       arg_max(price, (ts_ms, payload_id)) AS price,
       arg_max(market_cap, (ts_ms, payload_id)) AS market_cap,
       arg_max(total_volume, (ts_ms, payload_id)) AS total_volume
FROM align_metrics
GROUP BY ALL
