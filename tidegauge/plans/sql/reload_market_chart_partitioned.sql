-- Each day's latest known values in each series' newest usable response.
-- uses: chart_pairs, align_metrics
WITH usable AS (
    SELECT series, payload_id FROM chart_pairs GROUP BY ALL HAVING count(DISTINCT name) = 3
)
SELECT series, epoch_ms(ts_ms)::DATE - 1 AS close_date,
       arg_max(price, ts_ms) AS price,
       arg_max(market_cap, ts_ms) AS market_cap,
       arg_max(total_volume, ts_ms) AS total_volume
FROM align_metrics
WHERE payload_id IN (SELECT max(payload_id) FROM usable GROUP BY series)
GROUP BY ALL
