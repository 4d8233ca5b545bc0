-- The quotes that have a time, with NaN as null.
SELECT point_id, series, ts, received_at, timezone('UTC', ts)::DATE AS day,
       if(isfinite(price), price, NULL) AS price,
       if(isfinite(market_cap), market_cap, NULL) AS market_cap,
       if(isfinite(total_volume), total_volume, NULL) AS total_volume
FROM price_points
WHERE ts IS NOT NULL
