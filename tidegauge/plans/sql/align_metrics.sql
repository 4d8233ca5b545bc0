-- The milliseconds that all three arrays of a response hold.
-- uses: chart_pairs
SELECT payload_id, ts_ms, series,
       arg_max(value, pos) FILTER (name = 'prices') AS price,
       arg_max(value, pos) FILTER (name = 'market_caps') AS market_cap,
       arg_max(value, pos) FILTER (name = 'total_volumes') AS total_volume
FROM chart_pairs
WHERE ts_ms IS NOT NULL
GROUP BY payload_id, ts_ms, series
HAVING count(DISTINCT name) = 3
