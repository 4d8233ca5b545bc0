-- Each day's latest known market cap and volume of stablecoins.
-- uses: chart_pairs
WITH points AS (
    SELECT payload_id, ts_ms, series,
           arg_max(value, pos) FILTER (name = 'market_caps') AS market_cap,
           arg_max(value, pos) FILTER (name = 'total_volumes') AS total_volume
    FROM chart_pairs
    WHERE kind = 'stablecoin' AND name <> 'prices' AND ts_ms IS NOT NULL
    GROUP BY payload_id, ts_ms, series
    HAVING count(DISTINCT name) = 2
)
SELECT series, epoch_ms(ts_ms)::DATE - 1 AS close_date,
       arg_max(market_cap, (ts_ms, payload_id)) AS market_cap,
       arg_max(total_volume, (ts_ms, payload_id)) AS total_volume
FROM points
GROUP BY ALL
